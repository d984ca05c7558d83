"""Landing responses and writing the election tables.

The raw table keeps every decoded response once.  It is partitioned by endpoint
and bucketed by request, so a job that reads it picks the latest response of
each request where the rows lie, without moving a payload between tasks.  The
election job rebuilds its eight tables from the responses and replaces them on
a re-run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from escrutinio.operators import geography as geo
from escrutinio.operators import payloads, sheets
from escrutinio.sinks import settle
from escrutinio.sources.responses import chosen_decoded

RAW_COLUMNS = "response_id bigint, request_key string, url string, status int, fetched_at timestamp, payload string"
# Buckets of the raw table.  Every run that shares a table must use the same number.
RAW_BUCKETS = 64


def raw_table(spark: SparkSession, target: str, buckets: int = RAW_BUCKETS) -> str:
    """Make the raw table at ``target`` known to the session, new or landed before, and return its name.

    Bucketing is known to the catalog alone, so the files must be read by this name.
    """
    name = "crudo_" + hashlib.sha256(f"{target} {buckets}".encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        place = target.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({RAW_COLUMNS}, endpoint string) USING parquet PARTITIONED BY (endpoint) "
            f"CLUSTERED BY (request_key) SORTED BY (request_key) INTO {buckets} BUCKETS LOCATION '{place}'"
        )
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as err:
            if "FileNotFoundException" not in str(err):  # else nothing has landed yet
                raise
    return name


def read_raw(spark: SparkSession, target: str, buckets: int = RAW_BUCKETS) -> DataFrame:
    """The landed responses: ``response_id, endpoint, request_key, fetched_at, payload``."""
    return spark.table(raw_table(spark, target, buckets)).select("response_id", "endpoint", "request_key", "fetched_at", "payload")


def land_raw(spark: SparkSession, responses: DataFrame, target: str, buckets: int = RAW_BUCKETS) -> None:
    """Append the decoded responses that are not yet in the raw table at ``target``.

    They are written before they are filtered by outcome: Spark would test the
    outcome on the bodies, and so decode each one many times.
    """
    decoded = payloads.decode_bodies(responses).select("outcome", *spark.table(raw_table(spark, target, buckets)).columns)
    land_decoded(spark, settle(decoded, "descifradas"), target, buckets)


def land_decoded(spark: SparkSession, decoded: DataFrame, target: str, buckets: int = RAW_BUCKETS) -> None:
    """``land_raw`` of responses that are decoded already."""
    name = raw_table(spark, target, buckets)
    # Dealt out as the table is bucketed: each task writes one bucket, and the landed rows need not move.
    new = decoded.filter(F.col("outcome") == "ok").repartition(buckets, "request_key")
    landed = spark.table(name).select("request_key", "response_id")
    new.join(landed, ["request_key", "response_id"], "left_anti").select(*spark.table(name).columns).write.insertInto(name)


def chosen_landed(spark: SparkSession, target: str, buckets: int = RAW_BUCKETS) -> DataFrame:
    """The latest usable response of every request in the raw table, as ``chosen_responses`` gives them.

    Failed attempts are not landed, so ``intentos`` counts the decoded ones.
    """
    return chosen_decoded(spark.table(raw_table(spark, target, buckets)).withColumn("outcome", F.lit("ok")))


# Characters of a failed response's body that are kept for a look at what went wrong.
BODY_HEAD = 8000


def _failed() -> Column:
    return ~F.coalesce(F.col("status") == 200, F.lit(False)) | (F.col("outcome") != "ok")


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses with a status other than 200 or a body that does not decode."""
    return quarantine_decoded(payloads.decode_bodies(responses))


def quarantine_decoded(decoded: DataFrame) -> DataFrame:
    """``quarantine`` of responses that are decoded already."""
    return decoded.filter(_failed()).select(
        "response_id",
        "url",
        "status",
        "content_type",
        "headers",
        F.substring(F.col("body"), 1, BODY_HEAD).alias("body_head"),
        "error",
        "outcome",
    )


COUNTERS = [
    "departamentos",
    "provincias",
    "distritos",
    "locales",
    "actas_listado",
    "actas_detalle",
    "votos_detalle",
    "lineas_tiempo",
    "archivos_acta",
    "errores_detalle",
]


def election_tables(chosen: DataFrame) -> dict[str, DataFrame]:
    """The eight tables from the chosen responses."""
    responses = chosen
    documents = sheets.sheet_documents(responses)
    return {
        "provincias": geo.province_table(responses),
        "distritos": geo.district_table(responses),
        "locales": geo.polling_place_table(responses),
        "actas_listado": sheets.sheet_listing(responses),
        "actas_detalle": sheets.sheet_summary(documents),
        "votos_detalle": sheets.sheet_votes(documents),
        "lineas_tiempo": sheets.sheet_timeline(documents),
        "archivos_acta": sheets.sheet_attachments(documents),
    }


def _written(table: DataFrame, path: str) -> int:
    """Replace what is at ``path`` with the table as JSON lines; the rows are counted as they are written."""
    written = Observation()
    counted = table.observe(written, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return written.get["rows"]


def _listed_sheets(chosen: DataFrame) -> tuple[int, int]:
    """Listed sheets, and those with an id but no summary."""
    summaries = sheets.sheet_summary(sheets.sheet_documents(chosen)).select(F.col("id_acta").alias("summary")).distinct()
    listed = sheets.read_listing_pages(chosen).select("id_acta")
    return listed.join(summaries, F.col("id_acta") == F.col("summary"), "left").agg(
        F.count(F.lit(1)), F.count_if(F.col("id_acta").isNotNull() & F.col("summary").isNull())
    ).first()


def election_crawl(spark: SparkSession, responses: DataFrame, output: str) -> DataFrame:
    """Write the eight tables as JSON lines (null fields kept, replaced on a
    re-run), land raw responses, quarantine failures, write the manifest, and
    return the run counters as one row.

    Each body is decoded once; the tables, the raw table and the quarantine all
    come from that.
    """
    body = F.when(_failed(), F.substring("body", 1, BODY_HEAD))
    decoded = settle(payloads.decode_bodies(responses).withColumn("body", body), "descifradas")
    chosen = settle(chosen_decoded(decoded), "respuestas")
    counts = {name: _written(table, f"{output}/tablas/{name}") for name, table in election_tables(chosen).items()}
    counts["departamentos"] = geo.read_departments(chosen).count()
    counts["actas_listado"], counts["errores_detalle"] = _listed_sheets(chosen)
    land_decoded(spark, decoded, f"{output}/crudo")
    quarantine_decoded(decoded).write.mode("overwrite").parquet(f"{output}/cuarentena")
    manifest = spark.createDataFrame([tuple(int(counts[c]) for c in COUNTERS)], ", ".join(f"{c} bigint" for c in COUNTERS))
    manifest.withColumn("generado_en", F.current_timestamp()).write.mode("overwrite").json(f"{output}/manifiesto")
    return manifest
