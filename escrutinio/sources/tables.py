"""Landed tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from escrutinio.session import configure

RESPONSE_TABLES = ("ubigeo_responses", "api_responses")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    The session gets the settings that the jobs rely on, so that JSON with
    repeated keys reads the same way in every session.
    """
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_responses(spark: SparkSession, folder: str, names: tuple[str, ...] = RESPONSE_TABLES) -> DataFrame:
    """All HTTP attempts of the given response tables as one DataFrame."""
    frames = [read_table(spark, folder, n) for n in names]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
