"""A set of rows in named parts, each of which is replaced as a whole or not at all.

A load writes its parts to a folder of its own and then, as its last step, a
small list that says which parts it replaces.  Readers take every part from the
latest load that lists it.  A load that stops halfway has written no list, so
the old parts stay readable; loads of different parts can run at once.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _current(spark: SparkSession, target: str) -> DataFrame:
    """``part, load``: the load that holds each part now."""
    lists = spark.read.schema("part string, load string").option("basePath", f"{target}/lists")
    try:
        return lists.json(f"{target}/lists").groupBy("part").agg(F.max("load").alias("load"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "part string, load string")  # nothing published yet


def publish_parts(rows: DataFrame, target: str, column: str, parts: list[str] | None = None) -> None:
    """Replace parts of the set at ``target``; ``column`` names the part of each row.

    With ``parts`` only those are replaced, and a part without rows is emptied.
    Without it ``rows`` are the whole set: a part they don't hold is emptied too.
    The names of their parts are then read from ``rows`` again, not from the
    written text, so ``rows`` should be cheap to read by column.
    ``target`` may be any file-system URI the cluster can write to.
    """
    spark = rows.sparkSession
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"  # later loads sort last
    if parts is not None:
        rows = rows.where(F.col(column).isin(parts))
    rows.write.option("ignoreNullFields", "false").partitionBy(column).json(f"{target}/parts/load={load}")
    if parts is None:
        name = F.col(column).cast("string")
        written = rows.select(F.when(name != "", name).alias("part")).distinct()  # an empty name is written as null
        replaced = written.unionByName(_current(spark, target).select("part")).distinct()
    else:
        replaced = spark.createDataFrame([(part,) for part in parts], "part string")
    replaced.coalesce(1).write.json(f"{target}/lists/load={load}")


def read_load(spark: SparkSession, target: str, loads: list[str], schema: str, column: str) -> DataFrame:
    """The rows that some loads wrote, replaced or not."""
    columns = ", ".join(filter(None, [schema, f"`{column}` string", "load string"]))
    places = [f"{target}/parts/load={load}" for load in loads]
    return spark.read.schema(columns).option("basePath", f"{target}/parts").json(places)


def read_parts(spark: SparkSession, target: str, schema: str, column: str) -> DataFrame:
    """The current rows of every part; part names stay text."""
    current = _current(spark, target)
    loads = [row.load for row in current.select("load").distinct().collect()]  # at most one for each part
    if not loads:
        return spark.createDataFrame([], f"{schema}, `{column}` string")
    rows = read_load(spark, target, loads, schema, column)
    held = (F.col("part").eqNullSafe(F.col(column))) & (current["load"] == rows["load"])
    return rows.join(F.broadcast(current), held, "left_semi").drop("load")
