"""The geography tree: departments, provinces, districts and polling places.

Each level is read from the chosen responses (the latest usable response of
each request, see ``chosen_responses``).  A child
belongs to the parent whose code was *asked for* in the request URL, never to a
prefix of its own code.  The tree has a fixed size per election (a few thousand
rows), so its joins are small; adaptive execution broadcasts them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.jsontext import as_text
from escrutinio.functions.numbering import number_rows
from escrutinio.functions.text import normalize_code
from escrutinio.sources.responses import latest_of_endpoint, url_param

GEO_COLUMNS = [
    "ubigeo_departamento",
    "nombre_departamento",
    "ubigeo_provincia",
    "nombre_provincia",
    "ubigeo_distrito",
    "nombre_distrito",
]


def read_election_date(responses: DataFrame) -> DataFrame:
    """``data``: the data member of the latest usable election-date response, as JSON."""
    latest = latest_of_endpoint(responses, "/fecha/listarFecha")
    return latest.select(F.to_json(F.col("data")).alias("data"))


def _elements(df: DataFrame) -> DataFrame:
    return df.select("*", F.posexplode(F.try_variant_get(F.col("data"), "$", "array<variant>")).alias("__pos", "__e"))


def read_departments(responses: DataFrame) -> DataFrame:
    """``posicion, ubigeo, nombre`` of the latest usable department list."""
    rows = _elements(latest_of_endpoint(responses, "/ubigeos/departamentos"))
    return rows.select(
        F.col("__pos").cast("int").alias("posicion"),
        normalize_code(as_text(F.col("__e"), "ubigeo")).alias("ubigeo"),
        as_text(F.col("__e"), "nombre").alias("nombre"),
    )


def _children(responses: DataFrame, endpoint: str, parent_param: str, parent_col: str) -> DataFrame:
    rows = _elements(responses.filter(F.col("endpoint") == endpoint))
    return rows.select(
        url_param(parent_param).alias(parent_col),
        normalize_code(as_text(F.col("__e"), "ubigeo")).alias("ubigeo"),
        as_text(F.col("__e"), "nombre").alias("nombre"),
    )


def read_provinces(responses: DataFrame) -> DataFrame:
    """``ubigeo_departamento, ubigeo, nombre`` for each department asked for."""
    return _children(responses, "/ubigeos/provincias", "idUbigeoDepartamento", "ubigeo_departamento")


def read_districts(responses: DataFrame) -> DataFrame:
    """``ubigeo_provincia, ubigeo, nombre`` for each province asked for."""
    return _children(responses, "/ubigeos/distritos", "idUbigeoProvincia", "ubigeo_provincia")


def read_polling_places(responses: DataFrame) -> DataFrame:
    """``ubigeo_distrito, codigo_local_votacion, nombre_local_votacion`` per district asked for."""
    rows = _elements(responses.filter(F.col("endpoint") == "/ubigeos/locales"))
    return rows.select(
        url_param("idUbigeo").alias("ubigeo_distrito"),
        as_text(F.col("__e"), "codigoLocalVotacion").alias("codigo_local_votacion"),
        as_text(F.col("__e"), "nombreLocalVotacion").alias("nombre_local_votacion"),
    )


def province_table(responses: DataFrame) -> DataFrame:
    """Provinces with their department (linked by the code asked for)."""
    deps = read_departments(responses).select(
        F.col("ubigeo").alias("ubigeo_departamento"), F.col("nombre").alias("nombre_departamento")
    )
    provs = read_provinces(responses).select(
        "ubigeo_departamento", F.col("ubigeo").alias("ubigeo_provincia"), F.col("nombre").alias("nombre_provincia")
    )
    return deps.join(provs, "ubigeo_departamento").select(
        "ubigeo_departamento", "nombre_departamento", "ubigeo_provincia", "nombre_provincia"
    )


def district_table(responses: DataFrame) -> DataFrame:
    """Districts with province, department and ``longitud_ubigeo_distrito``."""
    dists = read_districts(responses).select(
        "ubigeo_provincia", F.col("ubigeo").alias("ubigeo_distrito"), F.col("nombre").alias("nombre_distrito")
    )
    return (
        province_table(responses)
        .join(dists, "ubigeo_provincia")
        .select(*GEO_COLUMNS, F.length("ubigeo_distrito").cast("int").alias("longitud_ubigeo_distrito"))
    )


def polling_place_table(responses: DataFrame) -> DataFrame:
    """Polling places with their full geography."""
    places = read_polling_places(responses)
    return (
        district_table(responses)
        .join(places, "ubigeo_distrito")
        .select(*GEO_COLUMNS, "codigo_local_votacion", "nombre_local_votacion")
    )


def select_departments(departments: DataFrame, codes: list[str]) -> DataFrame:
    """Departments whose trimmed code equals one of ``codes`` exactly."""
    if not codes:
        raise ValueError("codes must name at least one department")
    return departments.filter(F.col("ubigeo").isin(sorted(set(codes)))).select("ubigeo", "nombre")


def department_weights(responses: DataFrame) -> DataFrame:
    """``ubigeo, nombre, peso``: districts per department, 0 when none."""
    counts = district_table(responses).groupBy("ubigeo_departamento").agg(F.count(F.lit(1)).alias("peso"))
    deps = read_departments(responses)
    return deps.join(counts, deps["ubigeo"] == counts["ubigeo_departamento"], "left").select(
        "ubigeo", "nombre", F.coalesce(F.col("peso"), F.lit(0)).cast("bigint").alias("peso")
    )


def departments_by_weight(weights: DataFrame) -> DataFrame:
    """Departments ranked by weight, heaviest first, ties by code."""
    ranked = number_rows(weights, [F.desc("peso"), "ubigeo"], "posicion")
    return ranked.select(F.col("posicion").cast("int").alias("posicion"), "ubigeo", "nombre", "peso")


ASSIGNMENT_SCHEMA = "ubigeo string, nombre string, peso bigint, worker int"


def _assign_greedy(n_workers: int):
    def assign(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["peso", "ubigeo"], ascending=[False, True], kind="mergesort")
        loads = [0] * n_workers
        workers = []
        for weight in rows["peso"]:
            target = min(range(n_workers), key=lambda w: (loads[w], w))
            loads[target] += int(weight)
            workers.append(target)
        out = rows[["ubigeo", "nombre", "peso"]].copy()
        out["worker"] = workers
        return out

    return assign


def assign_departments(weights: DataFrame, n_workers: int = 4) -> DataFrame:
    """Give each department to a crawl worker: heaviest first, each to the worker
    with the smallest total so far (ties to the lowest worker number).

    The greedy choice is sequential over the department list, which has one row
    per department of the country (a few dozen), so it runs as one small group.
    """
    if n_workers < 1:
        raise ValueError("n_workers must be at least 1")
    return weights.groupBy(F.lit(0).alias("__all")).applyInPandas(
        _assign_greedy(n_workers), ASSIGNMENT_SCHEMA
    )
