"""The latest usable API response per request, and the readers built on it.

A response is usable when its status is 200, its body decodes to a JSON object
and that object has a ``data`` member that is not null (``success`` is not
checked).  Per ``request_key`` the latest usable response wins (latest
``fetched_at``, ties to the higher ``response_id``).

All choices happen in one shuffle on ``request_key`` (or on a column derived
one-to-one from it, so that a later join on that column reuses the partitioning).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_variant, is_json_object_text
from escrutinio.operators.payloads import decode_bodies

LISTING_KEY = r"^raw/actas/listado/(.+)_pagina_([0-9]+)\.json$"
DETAIL_KEY = r"^raw/actas/detalle/(.+)\.json$"


def with_usable_data(decoded: DataFrame) -> DataFrame:
    """Add ``usable`` and ``data`` (a variant, null when unusable) to responses with an ``outcome`` and a ``payload``."""
    doc = F.when(is_json_object_text(F.col("payload")), as_variant(F.col("payload")))
    # A column of its own, so that the tests made on it do not parse the payload again.
    rows = decoded.withColumn("data", F.try_variant_get(doc, "$.data", "variant"))
    data = F.col("data")
    usable = (
        F.coalesce(F.col("status") == 200, F.lit(False))
        & (F.col("outcome") == "ok")
        & data.isNotNull()
        & ~F.coalesce(F.is_variant_null(data), F.lit(True))
    )
    return rows.withColumns({"data": F.when(usable, data), "usable": usable})


def chosen_responses(responses: DataFrame) -> DataFrame:
    """The latest usable response of every request: ``response_id, endpoint,
    request_key, url, fetched_at, intentos, data`` (``data`` a variant;
    ``intentos`` counts the attempts of any outcome).

    Requests without a usable response give no row.  Both partition columns can
    be filtered on: Spark moves such a filter below the decoding, so a job
    decodes only the endpoints it reads.
    """
    return chosen_decoded(decode_bodies(responses))


def chosen_decoded(decoded: DataFrame) -> DataFrame:
    """``chosen_responses`` of responses that are decoded already.  Rows that are
    bucketed by request stay where they are."""
    request = Window.partitionBy("request_key", "endpoint")
    latest = request.orderBy(F.col("usable").desc(), F.col("fetched_at").desc(), F.col("response_id").desc())
    rows = with_usable_data(decoded).withColumns(
        {"__rank": F.row_number().over(latest), "intentos": F.count(F.lit(1)).over(request)}
    )
    return rows.filter((F.col("__rank") == 1) & F.col("usable")).select(
        "response_id", "endpoint", "request_key", "url", "fetched_at", "intentos", "data"
    )


def latest_of_endpoint(chosen: DataFrame, endpoint: str) -> DataFrame:
    """The single latest of the chosen responses of ``endpoint`` (an endpoint
    with one fixed request, such as the department list)."""
    rows = chosen.filter(F.col("endpoint") == endpoint)
    order = Window.partitionBy("endpoint").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return rows.withColumn("__rank", F.row_number().over(order)).filter(F.col("__rank") == 1).drop("__rank")


def url_param(name: str) -> Column:
    """The raw value of query parameter ``name`` in ``url``, as written (null when absent)."""
    pattern = r"[?&]" + name + r"=([^&#]*)"
    return F.when(F.col("url").rlike(pattern), F.regexp_extract(F.col("url"), pattern, 1))


def listing_request_parts() -> tuple[Column, Column]:
    """(district code, page number) parsed from a listing ``request_key``."""
    key = F.col("request_key")
    matches = key.rlike(LISTING_KEY)
    district = F.when(matches, F.regexp_extract(key, LISTING_KEY, 1))
    page = F.when(matches, F.regexp_extract(key, LISTING_KEY, 2).cast("bigint"))
    return district, page


def detail_request_id() -> Column:
    """Sheet id parsed from a detail ``request_key`` (null for other keys)."""
    key = F.col("request_key")
    return F.when(key.rlike(DETAIL_KEY), F.regexp_extract(key, DETAIL_KEY, 1).try_cast("bigint"))
