"""A vote tally that is kept up as responses land.

The tally over everything landed is a join of two sets: which sheets each
district lists, and the votes on each sheet.  A delivery of responses changes
both.  Only its own responses are decoded; what they replace is taken back and
what they bring is added, as signed rows, so the kept tally always equals one
computed anew over all responses.

Four tables under one folder keep what is needed between deliveries, each with a
part per delivery: ``paginas`` (the sheet ids of every listing page), ``actas``
(party and votes of every sheet), ``conteo`` (the tally after the delivery) and
``cambios`` (what the delivery changed).  A delivery's parts are replaced when it
is landed again, and ``conteo`` is written last, so a stopped run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_array, as_bigint
from escrutinio.operators.geography import district_table
from escrutinio.operators.tally import department_name, party_of, votes_of
from escrutinio.sinks import settle
from escrutinio.sources.responses import (
    DETAIL_KEY,
    LISTING_KEY,
    chosen_responses,
    detail_request_id,
    listing_request_parts,
)

PAIR = ["nombre_departamento", "partido"]
SCHEMAS = {
    "paginas": "ubigeo_distrito string, pagina bigint, fetched_at timestamp, response_id bigint, total_paginas bigint, ids array<bigint>",
    "actas": "id_acta bigint, fetched_at timestamp, response_id bigint, opciones array<struct<partido string, votos bigint>>",
    "conteo": "nombre_departamento string, partido string, votos bigint, filas bigint",
    "cambios": "nombre_departamento string, partido string, votos bigint, cambio bigint",
}


def _write(rows: DataFrame, target: str, name: str, delivery: int) -> None:
    rows.write.mode("overwrite").parquet(f"{target}/{name}/entrega={delivery}")


def _kept(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The kept table ``name`` with the number of each row's delivery."""
    return spark.read.schema(f"{SCHEMAS[name]}, entrega int").parquet(f"{target}/{name}")


def listing_pages(chosen: DataFrame) -> DataFrame:
    """Each chosen listing page as one row with the ids of its sheets."""
    district, page = listing_request_parts()
    ids = F.transform(as_array(F.col("data"), "content"), lambda item: as_bigint(item, "id"))
    return chosen.where(F.col("request_key").rlike(LISTING_KEY)).select(
        district.alias("ubigeo_distrito"),
        page.alias("pagina"),
        "fetched_at",
        "response_id",
        as_bigint(F.col("data"), "totalPaginas").alias("total_paginas"),
        F.coalesce(F.filter(ids, lambda i: i.isNotNull()), F.array().cast("array<bigint>")).alias("ids"),
    )


def sheet_options(chosen: DataFrame) -> DataFrame:
    """Each chosen sheet as one row with party and votes of its ballot options; none for a sheet without votes."""
    option = lambda o: F.struct(party_of(o).alias("partido"), votes_of(o).alias("votos"))
    options = F.transform(as_array(F.col("data"), "detalle"), option)
    return chosen.where(F.col("request_key").rlike(DETAIL_KEY)).select(
        detail_request_id().alias("id_acta"),
        "fetched_at",
        "response_id",
        F.coalesce(options, F.array().cast("array<struct<partido:string,votos:bigint>>")).alias("opciones"),
    )


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest response of every key, whichever delivery brought it."""
    others = [name for name in rows.columns if name not in (*keys, "fetched_at", "response_id", "entrega")]
    newest = F.max_by(F.struct(*others), F.struct("fetched_at", "response_id"))
    return rows.groupBy(*keys).agg(newest.alias("__row")).select(*keys, "__row.*")


def listed_sheets(pages: DataFrame) -> DataFrame:
    """``ubigeo_distrito, id_acta`` for every listing of a sheet, by the rules of ``listed_items``."""
    pages = latest(pages, ["ubigeo_distrito", "pagina"])
    totals = pages.where("pagina = 0").select("ubigeo_distrito", F.col("total_paginas").alias("total"))
    valid = pages.join(totals, "ubigeo_distrito").where("total IS NULL OR pagina < total")
    return valid.select("ubigeo_distrito", F.explode("ids").alias("id_acta"))


def _difference(after: DataFrame, before: DataFrame, keys: list[str], sums: dict[str, Column]) -> DataFrame:
    """Sums per key over the rows ``after`` minus those over ``before``; keys without a difference are left out."""
    signed = after.withColumn("signo", F.lit(1)).unionByName(before.withColumn("signo", F.lit(-1)))
    totals = signed.groupBy(*keys).agg(*(F.sum(value * F.col("signo")).alias(name) for name, value in sums.items()))
    return totals.where(" OR ".join(f"{name} <> 0" for name in sums))


def land_delivery(spark: SparkSession, target: str, responses: DataFrame, districts: DataFrame, delivery: int) -> None:
    """Land one delivery of responses and bring the tally under ``target`` up to date.

    ``districts`` has ``ubigeo_distrito`` and ``nombre_departamento``.  Deliveries
    are numbered upwards.  Responses that landed before, or are older than what
    is kept for their request, change nothing.
    """
    chosen = chosen_responses(responses)
    _write(listing_pages(chosen), target, "paginas", delivery)
    _write(sheet_options(chosen), target, "actas", delivery)
    earlier, present = F.col("entrega") < delivery, F.col("entrega") == delivery
    pages = _kept(spark, target, "paginas").where(earlier | present)
    sheets = _kept(spark, target, "actas").where(earlier | present)

    # Votes that sheets gained or lost, and listings that districts gained or lost.
    touched = sheets.join(sheets.where(present).select("id_acta").distinct(), "id_acta", "left_semi")
    votes_of_sheets = lambda rows: latest(rows, ["id_acta"]).select("id_acta", F.inline("opciones"))
    counted = {"votos": F.col("votos"), "filas": F.lit(1)}
    votes = _difference(votes_of_sheets(touched), votes_of_sheets(touched.where(earlier)), ["id_acta", "partido"], counted)
    votes = settle(votes, "votos")
    moved = pages.join(pages.where(present).select("ubigeo_distrito").distinct(), "ubigeo_distrito", "left_semi")
    listings = _difference(
        listed_sheets(moved), listed_sheets(moved.where(earlier)), ["ubigeo_distrito", "id_acta"], {"veces": F.lit(1)}
    )
    listings = settle(listings, "listados")

    # New votes where sheets were listed before, and all votes where listings are new.
    ids = votes.select("id_acta").distinct()
    before = listed_sheets(pages.where(earlier)).join(ids, "id_acta", "left_semi").withColumn("veces", F.lit(1))
    relisted = sheets.join(listings.select("id_acta").distinct(), "id_acta", "left_semi")
    everywhere = votes_of_sheets(relisted).withColumn("filas", F.lit(1)).join(listings, "id_acta")
    changed = votes.join(before, "id_acta").unionByName(everywhere).join(districts, "ubigeo_distrito")
    part = changed.groupBy(department_name(F.col("nombre_departamento")).alias(PAIR[0]), "partido").agg(
        F.sum(F.col("votos") * F.col("veces")).cast("bigint").alias("cambio"),
        F.sum(F.col("filas") * F.col("veces")).cast("bigint").alias("filas"),
    )
    part = settle(part, "cambios")
    empty = spark.createDataFrame([], SCHEMAS["conteo"])
    last = read_tally(spark, target, delivery - 1) if delivery else empty
    new = part.select(*PAIR, F.col("cambio").alias("votos"), "filas").unionByName(last)
    new = new.groupBy(*PAIR).agg(F.sum("votos").alias("votos"), F.sum("filas").alias("filas"))
    new = settle(new, "conteo")
    totals = part.where("cambio <> 0").select(*PAIR, "cambio").join(new, PAIR)
    _write(totals.select(*PAIR, "votos", "cambio"), target, "cambios", delivery)
    _write(new.where("filas <> 0"), target, "conteo", delivery)


def read_tally(spark: SparkSession, target: str, delivery: int) -> DataFrame:
    """The kept tally after a delivery, with the number of ballot options behind each total."""
    return spark.read.schema(SCHEMAS["conteo"]).parquet(f"{target}/conteo/entrega={delivery}")


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def keep_tally_by_day(spark: SparkSession, geography: DataFrame, responses: DataFrame, target: str) -> DataFrame:
    """Land ``responses`` day by day (UTC) and return what each day changed.

    Columns ``fecha, nombre_departamento, partido, votos`` (the total after that
    day) and ``cambio``.  ``geography`` holds the responses of the geography
    tree.  The tables under ``target`` stay, with one delivery per day.
    ``responses`` are computed once and dealt out by day, so that each landing
    reads its own day only.
    """
    districts = settle(district_table(chosen_responses(geography)).select("ubigeo_distrito", "nombre_departamento"), "distritos")
    dated = settle(responses.withColumn("fecha", utc_date(F.col("fetched_at"))), "respuestas_por_dia", by=("fecha",))
    days = [row.fecha for row in dated.select("fecha").distinct().orderBy("fecha").collect()]
    for delivery, day in enumerate(days):
        land_delivery(spark, target, dated.where(F.col("fecha") == day).drop("fecha"), districts, delivery)
    if not days:
        return spark.createDataFrame([], f"fecha date, {SCHEMAS['cambios']}")
    dates = spark.createDataFrame(list(enumerate(days)), "entrega int, fecha date")
    return _kept(spark, target, "cambios").join(F.broadcast(dates), "entrega").select("fecha", *PAIR, "votos", "cambio")
