"""Tally sheets: paged district listings, sheet detail documents and the flat
tables built from them.

Every function takes the chosen responses (the latest usable response of each
request, see ``chosen_responses``): listing pages and detail documents are
those rows whose request key names a page or a sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_array, as_bigint, as_double, as_text
from escrutinio.operators.geography import GEO_COLUMNS, district_table
from escrutinio.sources.responses import (
    DETAIL_KEY,
    LISTING_KEY,
    detail_request_id,
    listing_request_parts,
)

# Listing fields in output order: (source member, output column, type).
LISTING_FIELDS = [
    ("id", "id_acta", "bigint"),
    ("codigoMesa", "codigo_mesa", "string"),
    ("idEleccion", "id_eleccion", "bigint"),
    ("centroPoblado", "centro_poblado", "string"),
    ("nombreLocalVotacion", "nombre_local_votacion", "string"),
    ("totalElectoresHabiles", "total_electores_habiles", "bigint"),
    ("totalVotosEmitidos", "total_votos_emitidos", "bigint"),
    ("totalVotosValidos", "total_votos_validos", "bigint"),
    ("totalAsistentes", "total_asistentes", "bigint"),
    ("porcentajeParticipacionCiudadana", "porcentaje_participacion_ciudadana", "double"),
    ("estadoActa", "estado_acta", "string"),
    ("estadoComputo", "estado_computo", "string"),
    ("codigoEstadoActa", "codigo_estado_acta", "string"),
    ("descripcionEstadoActa", "descripcion_estado_acta", "string"),
    ("idMesa", "id_mesa", "bigint"),
    ("numeroCopia", "numero_copia", "string"),
    ("idUbigeoEleccion", "id_ubigeo_eleccion", "bigint"),
    ("idAmbitoGeografico", "id_ambito_geografico", "bigint"),
    ("idUbigeo", "id_ubigeo", "bigint"),
    ("codigoLocalVotacion", "codigo_local_votacion", "string"),
]

# Summary fields of a detail document, in output order.
SUMMARY_FIELDS = [
    ("id", "id_acta", "bigint"),
    ("codigoMesa", "codigo_mesa", "string"),
    ("descripcionMesa", "descripcion_mesa", "string"),
    ("idEleccion", "id_eleccion", "bigint"),
    ("ubigeoNivel01", "departamento", "string"),
    ("ubigeoNivel02", "provincia", "string"),
    ("ubigeoNivel03", "distrito", "string"),
    ("centroPoblado", "centro_poblado", "string"),
    ("nombreLocalVotacion", "nombre_local_votacion", "string"),
    ("totalElectoresHabiles", "total_electores_habiles", "bigint"),
    ("totalVotosEmitidos", "total_votos_emitidos", "bigint"),
    ("totalVotosValidos", "total_votos_validos", "bigint"),
    ("totalAsistentes", "total_asistentes", "bigint"),
    ("porcentajeParticipacionCiudadana", "porcentaje_participacion_ciudadana", "double"),
    ("estadoActa", "estado_acta", "string"),
    ("estadoComputo", "estado_computo", "string"),
    ("codigoEstadoActa", "codigo_estado_acta", "string"),
    ("descripcionEstadoActa", "descripcion_estado_acta", "string"),
    ("estadoActaResolucion", "estado_acta_resolucion", "string"),
    ("estadoDescripcionActaResolucion", "estado_descripcion_acta_resolucion", "string"),
    ("descripcionSubEstadoActa", "descripcion_sub_estado_acta", "string"),
    ("codigoSolucionTecnologica", "codigo_solucion_tecnologica", "string"),
    ("descripcionSolucionTecnologica", "descripcion_solucion_tecnologica", "string"),
]

# Ballot option fields, in output order.
VOTE_FIELDS = [
    ("descripcion", "descripcion", "string"),
    ("estado", "estado", "string"),
    ("grafico", "grafico", "string"),
    ("cargo", "cargo", "string"),
    ("sexo", "sexo", "string"),
    ("totalCandidatos", "total_candidatos", "bigint"),
    ("nvotos", "nvotos", "bigint"),
    ("nagrupacionPolitica", "nagrupacion_politica", "string"),
    ("nporcentajeVotosValidos", "nporcentaje_votos_validos", "double"),
    ("nporcentajeVotosEmitidos", "nporcentaje_votos_emitidos", "double"),
    ("ccodigo", "ccodigo", "string"),
    ("nposicion", "nposicion", "bigint"),
]

CANDIDATE_FIELDS = [
    ("apellidoPaterno", "candidato_apellido_paterno"),
    ("apellidoMaterno", "candidato_apellido_materno"),
    ("nombres", "candidato_nombres"),
    ("cdocumentoIdentidad", "candidato_documento"),
]

TIMELINE_FIELDS = [
    ("codigoEstadoActa", "codigo_estado_acta"),
    ("descripcionEstadoActa", "descripcion_estado_acta"),
    ("descripcionEstadoActaResolucion", "descripcion_estado_acta_resolucion"),
    ("fechaRegistro", "fecha_registro"),
]

ATTACHMENT_FIELDS = [
    ("id", "id_archivo"),
    ("tipo", "tipo"),
    ("nombre", "nombre"),
    ("descripcion", "descripcion"),
    ("daudFechaCreacion", "fecha_creacion"),
]

VOTE_COLUMNS = ["id_acta", "codigo_mesa"] + [c for _, c, _ in VOTE_FIELDS] + [c for _, c in CANDIDATE_FIELDS]


def _typed(value, member: str, kind: str):
    if kind == "bigint":
        return as_bigint(value, member)
    if kind == "double":
        return as_double(value, member)
    return as_text(value, member)


# ---------------------------------------------------------------- listings


def listed_items(responses: DataFrame, fields: list[Column]) -> DataFrame:
    """Every listed sheet of the usable listing pages.

    Columns: ``ubigeo_distrito, pagina, posicion``, then ``fields`` (read from the
    variant ``item``) and ``total_paginas`` (the district's page-0 total).  Pages
    at or beyond that total are ignored; a district without a usable page 0
    gives nothing.  Only the fields move between tasks, never whole pages.
    """
    pages = responses.filter(F.col("request_key").rlike(LISTING_KEY))
    district, page = listing_request_parts()
    pages = pages.select(district.alias("ubigeo_distrito"), page.alias("pagina"), "data")
    totals = pages.filter(F.col("pagina") == 0).select(
        "ubigeo_distrito", as_bigint(F.col("data"), "totalPaginas").alias("total_paginas")
    )
    items = pages.select("ubigeo_distrito", "pagina", F.posexplode(as_array(F.col("data"), "content")).alias("posicion", "item"))
    items = items.select("ubigeo_distrito", "pagina", F.col("posicion").cast("int").alias("posicion"), *fields)
    return items.join(totals, "ubigeo_distrito").filter(
        F.col("total_paginas").isNull() | (F.col("pagina") < F.col("total_paginas"))
    )


def read_listing_pages(responses: DataFrame) -> DataFrame:
    """``ubigeo_distrito, pagina, posicion, id_acta, codigo_mesa, total_paginas``."""
    item = F.col("item")
    return listed_items(responses, [as_bigint(item, "id").alias("id_acta"), as_text(item, "codigoMesa").alias("codigo_mesa")])


def sheet_listing(responses: DataFrame) -> DataFrame:
    """Geography of the listing district, then the twenty listing fields."""
    items = listed_items(responses, [_typed(F.col("item"), m, t).alias(c) for m, c, t in LISTING_FIELDS])
    geo = district_table(responses).drop("longitud_ubigeo_distrito")
    return items.join(geo, "ubigeo_distrito").select(*GEO_COLUMNS, *[c for _, c, _ in LISTING_FIELDS])


def detail_candidates(responses: DataFrame, descargar_detalle: bool = True) -> DataFrame:
    """Distinct non-null sheet ids listed; none when detail download is off."""
    ids = read_listing_pages(responses).select("id_acta").filter(F.col("id_acta").isNotNull()).distinct()
    return ids if descargar_detalle else ids.limit(0)


# ---------------------------------------------------------------- details


def sheet_documents(responses: DataFrame) -> DataFrame:
    """Detail documents: ``request_id`` (the id asked for), ``doc`` (variant object),
    ``fetched_at`` and ``intentos``.  Partitioned by ``request_id``."""
    chosen = responses.filter(F.col("request_key").rlike(DETAIL_KEY)).withColumn("request_id", detail_request_id())
    is_object = F.schema_of_variant(F.col("data")).startswith("OBJECT")
    return chosen.filter(is_object).select("request_id", F.col("data").alias("doc"), "fetched_at", "intentos")


def read_sheet_details(responses: DataFrame) -> DataFrame:
    """``id_acta, data, fetched_at, intentos`` per fetched sheet."""
    return sheet_documents(responses).select(
        F.col("request_id").alias("id_acta"),
        F.to_json(F.col("doc")).alias("data"),
        "fetched_at",
        F.col("intentos").cast("bigint").alias("intentos"),
    )


def _count(doc, member: str):
    return F.coalesce(F.array_size(as_array(doc, member)), F.lit(0)).cast("int")


def sheet_summary(documents: DataFrame) -> DataFrame:
    """One row per non-empty document: scalar fields and the three list lengths."""
    doc = F.col("doc")
    non_empty = F.schema_of_variant(doc) != "OBJECT<>"
    return documents.filter(non_empty).select(
        *[_typed(doc, m, t).alias(c) for m, c, t in SUMMARY_FIELDS],
        _count(doc, "detalle").alias("cantidad_detalle_votos"),
        _count(doc, "lineaTiempo").alias("cantidad_linea_tiempo"),
        _count(doc, "archivos").alias("cantidad_archivos"),
    )


def vote_options(documents: DataFrame, carry: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per ballot option: ``request_id``, document ``id_acta`` and
    ``codigo_mesa``, the columns ``carry``, and ``option`` (variant)."""
    doc = F.col("doc")
    return documents.select(
        "request_id",
        as_bigint(doc, "id").alias("id_acta"),
        as_text(doc, "codigoMesa").alias("codigo_mesa"),
        *carry,
        F.explode(as_array(doc, "detalle")).alias("option"),
    )


def vote_columns(options: DataFrame) -> list:
    """The eighteen flat vote columns of ``vote_options`` rows."""
    opt = F.col("option")
    first = F.get(as_array(opt, "candidato"), 0)
    return [
        "id_acta",
        "codigo_mesa",
        *[_typed(opt, m, t).alias(c) for m, c, t in VOTE_FIELDS],
        *[as_text(first, m).alias(c) for m, c in CANDIDATE_FIELDS],
    ]


def sheet_votes(documents: DataFrame) -> DataFrame:
    """One row per ballot option with its first candidate's four fields."""
    options = vote_options(documents)
    return options.select(*vote_columns(options))


def sheet_timeline(documents: DataFrame) -> DataFrame:
    """One row per status change of each sheet."""
    doc = F.col("doc")
    rows = documents.select(
        as_bigint(doc, "id").alias("id_acta"),
        as_text(doc, "codigoMesa").alias("codigo_mesa"),
        F.explode(as_array(doc, "lineaTiempo")).alias("e"),
    )
    return rows.select("id_acta", "codigo_mesa", *[as_text(F.col("e"), m).alias(c) for m, c in TIMELINE_FIELDS])


def sheet_attachments(documents: DataFrame) -> DataFrame:
    """One row per attachment of each sheet (metadata only)."""
    doc = F.col("doc")
    rows = documents.select(
        as_bigint(doc, "id").alias("id_acta"),
        as_text(doc, "codigoMesa").alias("codigo_mesa"),
        F.explode(as_array(doc, "archivos")).alias("e"),
    )
    return rows.select("id_acta", "codigo_mesa", *[as_text(F.col("e"), m).alias(c) for m, c in ATTACHMENT_FIELDS])


# ---------------------------------------------------------------- joins


def listing_geography(responses: DataFrame) -> DataFrame:
    """``id_acta`` and the six geography columns of every listing of a non-null id."""
    items = read_listing_pages(responses).filter(F.col("id_acta").isNotNull()).select("id_acta", "ubigeo_distrito")
    geo = district_table(responses).drop("longitud_ubigeo_distrito")
    return items.join(geo, "ubigeo_distrito").select("id_acta", *GEO_COLUMNS)


def geo_vote_options(responses: DataFrame) -> DataFrame:
    """Ballot options stamped with the geography of each listing of their sheet.

    A sheet listed under two districts gives its options once per listing; a
    sheet never listed gives none.  Columns: those of ``vote_options`` plus GEO.
    """
    listings = listing_geography(responses).withColumnRenamed("id_acta", "request_id")
    # Joined as one row per sheet; only then do its options become rows.
    return vote_options(sheet_documents(responses).join(listings, "request_id"), GEO_COLUMNS)


def attach_geo_context(responses: DataFrame) -> DataFrame:
    """The flat vote-rows table: eighteen vote columns, then the six geography columns."""
    rows = geo_vote_options(responses)
    return rows.select(*vote_columns(rows), *GEO_COLUMNS)


def listing_with_detail(responses: DataFrame) -> DataFrame:
    """Each listed sheet with ``detalle`` (its detail was read) and ``error``."""
    items = read_listing_pages(responses).select("ubigeo_distrito", "pagina", "posicion", "id_acta")
    fetched = sheet_documents(responses).select(F.col("request_id").alias("id_acta")).withColumn("__f", F.lit(True))
    joined = items.join(fetched, "id_acta", "left")
    detalle = F.coalesce(F.col("__f"), F.lit(False))
    return joined.select(
        "ubigeo_distrito",
        "pagina",
        "posicion",
        "id_acta",
        detalle.alias("detalle"),
        (F.col("id_acta").isNotNull() & ~detalle).alias("error"),
    )


def consolidate_listing(responses: DataFrame) -> DataFrame:
    """One row per district: both code forms, its listed-sheet count and ids in page order.

    The ids of one district form one array, so a district's listing is gathered
    in one place; the array holds one number per listed sheet.
    """
    from escrutinio.functions.text import code_without_leading_zeros

    items = read_listing_pages(responses)
    per_district = items.groupBy("ubigeo_distrito").agg(
        F.count(F.lit(1)).alias("total_actas"),
        F.array_sort(F.collect_list(F.struct("pagina", "posicion", "id_acta"))).alias("__ids"),
    )
    districts = district_table(responses).select("ubigeo_distrito")
    joined = districts.join(per_district, "ubigeo_distrito", "left")
    return joined.select(
        "ubigeo_distrito",
        code_without_leading_zeros(F.col("ubigeo_distrito")).alias("ubigeo_actas"),
        F.coalesce(F.col("total_actas"), F.lit(0)).cast("bigint").alias("total_actas"),
        F.coalesce(
            F.transform(F.col("__ids"), lambda s: s["id_acta"]), F.array().cast("array<bigint>")
        ).alias("ids_acta"),
    )


# ---------------------------------------------------------------- resume


def pending_requests(responses: DataFrame) -> DataFrame:
    """Listing pages and sheet details that still have no usable response.

    Expected pages: page 0 of every district of the geography, and pages 1 to
    T-1 where T is the total of the district's usable page 0.  Expected
    details: every non-null id on a usable listing page.  Columns ``kind,
    request_key, ubigeo_distrito, pagina, id_acta``.
    """
    districts = district_table(responses).select("ubigeo_distrito").distinct()
    listing_keys = responses.filter(F.col("request_key").rlike(LISTING_KEY))
    landed_pages = listing_keys.select("request_key")
    page0 = listing_keys.select(listing_request_parts()[0].alias("ubigeo_distrito"), listing_request_parts()[1].alias("pagina"), "data")
    totals = page0.filter(F.col("pagina") == 0).select(
        "ubigeo_distrito", as_bigint(F.col("data"), "totalPaginas").alias("total_paginas")
    )
    expected_pages = districts.join(totals, "ubigeo_distrito", "left").select(
        "ubigeo_distrito",
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.greatest(F.coalesce(F.col("total_paginas"), F.lit(1)) - 1, F.lit(0)).cast("bigint"))
        ).alias("pagina"),
    )
    expected_pages = expected_pages.withColumn(
        "request_key", F.concat(F.lit("raw/actas/listado/"), F.col("ubigeo_distrito"), F.lit("_pagina_"), F.col("pagina").cast("string"), F.lit(".json"))
    )
    missing_pages = expected_pages.join(landed_pages, "request_key", "left_anti").select(
        F.lit("listing").alias("kind"), "request_key", "ubigeo_distrito", "pagina", F.lit(None).cast("bigint").alias("id_acta")
    )
    listed = read_listing_pages(responses).filter(F.col("id_acta").isNotNull())
    expected_details = listed.groupBy("id_acta").agg(F.min("ubigeo_distrito").alias("ubigeo_distrito")).withColumn(
        "request_key", F.concat(F.lit("raw/actas/detalle/"), F.col("id_acta").cast("string"), F.lit(".json"))
    )
    landed_details = responses.filter(F.col("request_key").rlike(DETAIL_KEY)).select("request_key")
    missing_details = expected_details.join(landed_details, "request_key", "left_anti").select(
        F.lit("detail").alias("kind"), "request_key", "ubigeo_distrito", F.lit(None).cast("bigint").alias("pagina"), "id_acta"
    )
    return missing_pages.unionByName(missing_details)


def pending_details(chosen: DataFrame, attempts: DataFrame) -> DataFrame:
    """Listed sheets without a usable detail, per listing district, with what was tried.

    ``chosen`` holds the usable responses and ``attempts`` all of them.  Every
    usable listing page counts, also one beyond the total that page 0 gives.
    Columns ``ubigeo_distrito, id_acta, request_key, intentos, ultimo_status``.
    """
    pages = chosen.filter(F.col("request_key").rlike(LISTING_KEY))
    ids = F.transform(as_array(F.col("data"), "content"), lambda item: as_bigint(item, "id"))
    listed = (
        pages.select(listing_request_parts()[0].alias("ubigeo_distrito"), F.explode(ids).alias("id_acta"))
        .filter(F.col("id_acta").isNotNull())
        .distinct()
        .withColumn("request_key", F.format_string("raw/actas/detalle/%d.json", "id_acta"))
    )
    tried = (
        attempts.filter(F.col("request_key").rlike(DETAIL_KEY))
        .groupBy("request_key")
        .agg(
            F.count(F.lit(1)).alias("intentos"),
            F.max_by("status", F.struct("fetched_at", "response_id")).alias("ultimo_status"),
        )
    )
    missing = listed.join(chosen.filter(F.col("request_key").rlike(DETAIL_KEY)), "request_key", "left_anti")
    return missing.join(tried, "request_key", "left").select(
        "ubigeo_distrito",
        "id_acta",
        "request_key",
        F.coalesce("intentos", F.lit(0)).cast("bigint").alias("intentos"),
        "ultimo_status",
    )


def participation_by_district(responses: DataFrame) -> DataFrame:
    """Turnout per listing district over its fetched sheets: sheets, eligible
    voters, attendees, votes cast and valid votes, and attendees over eligible
    voters.  A sheet counts once in each district that lists it."""
    summary = sheet_summary(sheet_documents(responses))
    listed = listing_geography(responses).select("id_acta", "ubigeo_departamento", "nombre_departamento", "ubigeo_distrito", "nombre_distrito").distinct()
    rows = listed.join(summary, "id_acta")
    per = rows.groupBy("ubigeo_departamento", "nombre_departamento", "ubigeo_distrito", "nombre_distrito").agg(
        F.count(F.lit(1)).cast("bigint").alias("actas"),
        F.sum("total_electores_habiles").cast("bigint").alias("electores_habiles"),
        F.sum("total_asistentes").cast("bigint").alias("asistentes"),
        F.sum("total_votos_emitidos").cast("bigint").alias("votos_emitidos"),
        F.sum("total_votos_validos").cast("bigint").alias("votos_validos"),
    )
    return per.withColumn(
        "participacion", F.when(F.col("electores_habiles") > 0, F.col("asistentes") / F.col("electores_habiles"))
    )
