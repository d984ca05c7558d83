"""Questions about counted sheets: who leads a runoff, how votes moved between
two elections, how the count went hour by hour, and which sheets contradict
themselves.

Every function takes chosen responses or the sheet documents made from them.
Votes are summed per party before anything is ranked or compared, so a district
or department with many sheets costs one row per party and task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_array, as_bigint, as_text
from escrutinio.functions.times import utc_instant
from escrutinio.operators.sheets import listed_items, sheet_documents, vote_options
from escrutinio.operators.tally import department_name, names_party, option_votes, party_of, votes_of

COUNTED_STATE = "C"
STATE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _has_options(doc: Column) -> Column:
    return F.coalesce(F.array_size(as_array(doc, "detalle")) > 0, F.lit(False))


# ---------------------------------------------------------------- runoff


def runoff_calls(responses: DataFrame) -> DataFrame:
    """Leader and lead of each district, and whether the missing sheets could change them.

    A sheet listed several times in a district counts once there, with the
    greatest number of voters that its listings give; a listed sheet without an
    id is one of its own and never counted.  Blank and null votes elect nobody.
    ``decidido`` is true when the lead exceeds the voters of the missing sheets.
    """
    item = F.col("item")
    fields = [as_bigint(item, "id").alias("request_id"), as_bigint(item, "totalElectoresHabiles").alias("electores")]
    items = listed_items(responses, fields).select("ubigeo_distrito", "request_id", "electores")
    named = (
        items.where("request_id IS NOT NULL")
        .groupBy("ubigeo_distrito", "request_id")
        .agg(F.max("electores").alias("electores"))
    )
    documents = sheet_documents(responses).where(_has_options(F.col("doc")))
    counted = documents.select("request_id", F.lit(True).alias("contada"))
    sheets = named.join(counted, "request_id", "left").unionByName(
        items.where("request_id IS NULL"), allowMissingColumns=True
    )
    missing = F.when(F.col("contada").isNull(), F.col("electores"))
    totals = sheets.groupBy("ubigeo_distrito").agg(
        F.count(F.lit(1)).alias("actas"),
        F.count("contada").alias("contadas"),
        F.coalesce(F.sum(missing), F.lit(0)).alias("pendientes"),
    )

    votes = option_votes(vote_options(documents).where(names_party(F.col("option"))))
    by_party = (
        named.select("ubigeo_distrito", "request_id")
        .join(votes, "request_id")
        .groupBy("ubigeo_distrito", "partido")
        .agg(F.sum("votos").alias("votos"))
    )
    place = F.row_number().over(Window.partitionBy("ubigeo_distrito").orderBy(F.desc("votos"), "partido"))
    first_two = by_party.withColumn("puesto", place).where("puesto <= 2")
    leaders = first_two.groupBy("ubigeo_distrito").agg(
        F.max(F.when(F.col("puesto") == 1, F.col("partido"))).alias("lider"),
        F.max(F.when(F.col("puesto") == 1, F.col("votos"))).alias("votos_lider"),
        F.max(F.when(F.col("puesto") == 2, F.col("votos"))).alias("votos_segundo"),
    )
    lead = F.col("votos_lider") - F.coalesce("votos_segundo", F.lit(0))
    return (
        totals.join(leaders, "ubigeo_distrito", "left")
        .withColumn("ventaja", F.coalesce(lead, F.lit(0)))
        .select(
            "ubigeo_distrito",
            "actas",
            "contadas",
            "lider",
            F.coalesce("votos_lider", F.lit(0)).alias("votos_lider"),
            "ventaja",
            "pendientes",
            (F.col("ventaja") > F.col("pendientes")).alias("decidido"),
        )
    )


def election_swing(documents: DataFrame, election_a: int, election_b: int) -> DataFrame:
    """Votes of each department and party in two elections, and the change.

    Only polling tables with a counted sheet in both elections are compared, so
    a difference is one of votes and not of sheets still missing.
    """
    doc = F.col("doc")
    sheets = documents.select(
        "doc",
        as_text(doc, "codigoMesa").alias("mesa"),
        as_bigint(doc, "idEleccion").alias("eleccion"),
        department_name(as_text(doc, "ubigeoNivel01")).alias("departamento"),
    ).where(F.col("eleccion").isin(election_a, election_b) & F.col("mesa").isNotNull() & _has_options(doc))
    in_a, in_b = F.col("eleccion") == election_a, F.col("eleccion") == election_b
    compared = sheets.groupBy("mesa").agg(F.max(in_a).alias("a"), F.max(in_b).alias("b")).where("a AND b").select("mesa")
    options = sheets.select("mesa", "eleccion", "departamento", F.explode(as_array(doc, "detalle")).alias("option"))
    votes = options.select(
        "mesa", "eleccion", "departamento", party_of(F.col("option")).alias("partido"), votes_of(F.col("option")).alias("votos")
    )
    sums = votes.join(compared, "mesa").groupBy("departamento", "partido").agg(
        F.coalesce(F.sum(F.when(in_a, F.col("votos"))), F.lit(0)).alias("votos_a"),
        F.coalesce(F.sum(F.when(in_b, F.col("votos"))), F.lit(0)).alias("votos_b"),
    )
    return sums.withColumn("cambio", F.col("votos_b") - F.col("votos_a"))


# ---------------------------------------------------------------- progress


def counting_progress(documents: DataFrame) -> DataFrame:
    """Votes and share of every party after each hour in which sheets were counted.

    A sheet is counted when its time line first reaches the counted state; dates
    are UTC.  The result has a row for every such hour and every party, also
    for a party without votes so far.
    """
    doc = F.col("doc")
    reached = F.transform(
        as_array(doc, "lineaTiempo"),
        lambda step: F.when(
            (as_text(step, "codigoEstadoActa") == COUNTED_STATE) & as_text(step, "fechaRegistro").rlike(STATE_DATE),
            as_text(step, "fechaRegistro").try_cast("timestamp_ntz"),
        ),
    )
    sheets = documents.select("doc", utc_instant(F.array_min(reached)).alias("contada"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("contada") / 3600) * 3600)
    sheets = sheets.where("contada IS NOT NULL").select("doc", hour.alias("hora"))
    options = sheets.select("hora", F.explode(as_array(doc, "detalle")).alias("option"))
    by_party = (
        options.select("hora", party_of(F.col("option")).alias("partido"), votes_of(F.col("option")).alias("votos"))
        .groupBy("hora", "partido")
        .agg(F.sum("votos").alias("nuevos"))
    )
    per_hour = (
        sheets.groupBy("hora")
        .agg(F.count(F.lit(1)).alias("actas_hora"))
        .join(by_party.groupBy("hora").agg(F.sum("nuevos").alias("votos_hora")), "hora", "left")
    )
    # The hours of one count are few; each party gets all of them.
    hours = per_hour.agg(F.collect_list("hora")).scalar()
    grid = by_party.select("partido").distinct().select("partido", F.explode(hours).alias("hora"))
    so_far = Window.partitionBy("partido").orderBy("hora").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        grid.join(per_hour, "hora")
        .join(by_party, ["hora", "partido"], "left")
        .select(
            "hora",
            "partido",
            F.sum("actas_hora").over(so_far).alias("actas"),
            F.coalesce(F.sum("nuevos").over(so_far), F.lit(0)).alias("votos"),
            F.sum("votos_hora").over(so_far).alias("todos"),
        )
    )
    share = F.when(F.col("todos") != 0, 100 * F.col("votos") / F.col("todos"))
    return running.select("hora", "partido", "actas", "votos", share.alias("porcentaje"))


# ---------------------------------------------------------------- audit


def sheet_contradictions(documents: DataFrame) -> DataFrame:
    """``id_acta, regla, valor, referencia`` for every rule that a sheet breaks.

    * ``suma``: the options' votes do not add up to the votes cast;
    * ``validos``: more valid votes than votes cast;
    * ``electores``: more votes cast than voters;
    * ``repetida``: several sheets of one polling table in one election.

    A rule that needs an absent figure is not broken.
    """
    doc = F.col("doc")
    votes = F.transform(as_array(doc, "detalle"), lambda option: F.coalesce(as_bigint(option, "nvotos"), F.lit(0)))
    figures = documents.select(
        F.col("request_id").alias("id_acta"),
        as_bigint(doc, "idEleccion").alias("eleccion"),
        as_text(doc, "codigoMesa").alias("mesa"),
        F.when(F.size(votes) > 0, F.aggregate(votes, F.lit(0).cast("bigint"), lambda total, n: total + n)).alias("suma"),
        as_bigint(doc, "totalVotosEmitidos").alias("emitidos"),
        as_bigint(doc, "totalVotosValidos").alias("validos"),
        as_bigint(doc, "totalElectoresHabiles").alias("electores"),
    )
    rules = [
        ("suma", F.col("suma"), F.col("emitidos"), F.col("suma") != F.col("emitidos")),
        ("validos", F.col("validos"), F.col("emitidos"), F.col("validos") > F.col("emitidos")),
        ("electores", F.col("emitidos"), F.col("electores"), F.col("emitidos") > F.col("electores")),
    ]
    findings = F.array(
        *[
            F.when(broken, F.struct(F.lit(name).alias("regla"), value.alias("valor"), limit.alias("referencia")))
            for name, value, limit, broken in rules
        ]
    )
    contradicting = figures.select("id_acta", F.explode(F.array_compact(findings)).alias("f")).select("id_acta", "f.*")
    repeated = figures.groupBy("eleccion", "mesa").agg(F.count(F.lit(1)).alias("valor")).where("valor > 1")
    copies = figures.select("id_acta", "eleccion", "mesa").join(repeated, ["eleccion", "mesa"])
    return contradicting.unionByName(
        copies.select("id_acta", F.lit("repetida").alias("regla"), "valor", F.lit(1).cast("bigint").alias("referencia"))
    )


def sheet_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``sheet_contradictions`` of several tables of documents, each judged alone."""
    found = [
        sheet_contradictions(documents).select(F.lit(name).alias("tabla"), "id_acta", "regla", "valor", "referencia")
        for name, documents in tables.items()
    ]
    return reduce(DataFrame.unionByName, found)
