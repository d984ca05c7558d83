"""Crawl an election from nothing: every answer names the next requests.

The crawl goes down the levels of the election: departments, provinces,
districts, their polling places and first listing pages, the further pages, and
the sheets that any page lists.  Each level is one table of requests, sent by
many tasks at once and landed before it is read, so a run that stops can go on
from what it landed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_array, as_bigint, as_text
from escrutinio.functions.text import code_without_leading_zeros, normalize_code
from escrutinio.session import configure, work_location
from escrutinio.sinks import settle
from escrutinio.sources.fetch import fetch_responses
from escrutinio.sources.responses import chosen_responses, listing_request_parts

REQUEST = "endpoint string, request_key string, url string"


def _requests(rows: DataFrame, endpoint: str, key: str, url: str, *values: Column | str) -> DataFrame:
    """Requests whose key and URL hold ``values`` in the places marked %s."""
    return rows.select(
        F.lit(endpoint).alias("endpoint"),
        F.format_string(key, *values).alias("request_key"),
        F.format_string(url, *values).alias("url"),
    )


def _codes(answers: DataFrame, endpoint: str) -> DataFrame:
    """``code`` of every place that the answers of ``endpoint`` name."""
    named = F.try_variant_get(F.col("data"), "$", "array<variant>")
    places = answers.where(F.col("endpoint") == endpoint).select(F.explode(named).alias("place"))
    return places.select(normalize_code(as_text(F.col("place"), "ubigeo")).alias("code")).where("code <> ''")


def live_crawl(
    spark: SparkSession,
    base_url: str,
    fetch: Callable[[DataFrame], DataFrame] = fetch_responses,
    earlier: DataFrame | None = None,
    landing: str | None = None,
    election: int = 10,
    page_size: int = 100,
) -> DataFrame:
    """``request_key, obtenida`` for every request sent: whether it got a usable answer.

    ``fetch`` turns requests (``endpoint, request_key, url``) into response
    rows; by default it asks over HTTP, at a fixed rate.  All
    responses, failures included, land in a new folder ``landing`` (by default
    in the shared folder), one table per level.  ``earlier`` holds the responses
    of a stopped run: what they answer is read from there and not asked again.
    """
    landing = landing or work_location(configure(spark), "rastreo")
    known = settle(chosen_responses(earlier), "respondidas") if earlier is not None else None
    sent = []

    def ask(level: str, *requests: DataFrame) -> DataFrame:
        """Usable answers to the requests, each asked once."""
        wanted = settle(reduce(DataFrame.unionByName, requests).dropDuplicates(["request_key"]), level)
        missing = wanted.join(known, "request_key", "left_anti") if known is not None else wanted
        fetch(missing).write.parquet(f"{landing}/{level}")
        landed = spark.read.parquet(f"{landing}/{level}")
        answers = settle(chosen_responses(landed), level)
        answered = answers.select("request_key", F.lit(True).alias("obtenida"))
        sent.append(
            missing.select("request_key")
            .join(answered, "request_key", "left")
            .select("request_key", F.coalesce("obtenida", F.lit(False)).alias("obtenida"))
        )
        return answers if known is None else answers.unionByName(known.join(wanted, "request_key", "left_semi").select(answers.columns))

    scope = f"idEleccion={election}&idAmbitoGeografico=1"
    start = [
        ("/fecha/listarFecha", "raw/fecha/listarFecha.json", f"{base_url}/fecha/listarFecha"),
        ("/ubigeos/departamentos", "raw/ubigeos/departamentos/departamentos.json", f"{base_url}/ubigeos/departamentos?{scope}"),
    ]
    departments = _codes(ask("inicio", spark.createDataFrame(start, REQUEST)), "/ubigeos/departamentos")

    endpoint = "/ubigeos/provincias"
    url = f"{base_url}{endpoint}?{scope}&idUbigeoDepartamento=%s"
    provinces = _codes(ask("provincias", _requests(departments, endpoint, "raw/ubigeos/provincias/%s.json", url, "code")), endpoint)

    endpoint = "/ubigeos/distritos"
    url = f"{base_url}{endpoint}?{scope}&idUbigeoProvincia=%s"
    districts = _codes(ask("distritos", _requests(provinces, endpoint, "raw/ubigeos/distritos/%s.json", url, "code")), endpoint)

    # Listings are asked for with the district's code as a number.
    unpadded = code_without_leading_zeros(F.col("code"))
    page_key = "raw/actas/listado/%1$s_pagina_%2$s.json"
    page_url = f"{base_url}/actas?pagina=%2$s&tamanio={page_size}&idAmbitoGeografico=1&idUbigeo=%3$s"
    first_pages = ask(
        "distrito",
        _requests(districts, "/ubigeos/locales", "raw/locales/%s.json", f"{base_url}/ubigeos/locales?idUbigeo=%s", "code"),
        _requests(districts, "/actas", page_key, page_url, "code", F.lit(0), unpadded),
    ).where("endpoint = '/actas'")

    last = as_bigint(F.col("data"), "totalPaginas") - 1
    further = first_pages.select(listing_request_parts()[0].alias("code"), last.alias("last")).where("last > 0")
    numbered = further.select("code", F.explode(F.sequence(F.lit(1).cast("bigint"), "last")).alias("page"))
    pages = first_pages.unionByName(ask("paginas", _requests(numbered, "/actas", page_key, page_url, "code", "page", unpadded)))

    sheets = pages.select(F.explode(as_array(F.col("data"), "content")).alias("sheet"))
    ids = sheets.select(as_bigint(F.col("sheet"), "id").cast("string").alias("id")).where("id IS NOT NULL")
    ask("detalles", _requests(ids, "/actas/{id}", "raw/actas/detalle/%s.json", f"{base_url}/actas/%s", "id"))
    return reduce(DataFrame.unionByName, sent)
