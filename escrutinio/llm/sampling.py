"""Bounded samples for fitting models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(frame: DataFrame, id_column: str, size: int) -> DataFrame:
    """At most ``size`` rows of ``frame``, the same ones in every run where ids are not repeated.

    The ids with the smallest hashes are chosen from the id column alone, so no
    long column moves; their rows are then read with a broadcast of those ids,
    whose number ``size`` bounds.
    """
    ids = frame.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(size)
    return frame.join(F.broadcast(ids.distinct()), id_column, "left_semi").limit(size)
