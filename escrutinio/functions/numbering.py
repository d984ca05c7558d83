"""Row numbers over a whole table without sending it to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.sinks import settle


def number_rows(frame: DataFrame, order: list[str | Column], out: str) -> DataFrame:
    """Add ``out`` (bigint): the place of each row, from 1, in ``order`` over all of ``frame``.

    Spark sorts by ranges, each task numbers its own range, and the sizes of the
    earlier ranges, one number a task, are added.  Rows that ``order`` leaves
    equal get neighbouring numbers.  The numbered rows are written to the shared
    folder once, so that they keep their numbers when an executor is lost.
    """
    # The high bits of this id hold the range, the low 33 bits the row in it.
    placed = settle(frame.orderBy(*order).withColumn("__place", F.monotonically_increasing_id()), "numbered")
    part, row = F.shiftright("__place", 33), F.col("__place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg((F.max(row) + 1).alias("size")).orderBy("part").collect()
    before, rows = 0, []
    for size in sizes:
        rows.append((size.part, before))
        before += size.size
    starts = frame.sparkSession.createDataFrame(rows, "__part bigint, __before bigint")
    return (
        placed.join(F.broadcast(starts), part == F.col("__part"))
        .withColumn(out, F.col("__before") + row + 1)
        .drop("__place", "__part", "__before")
    )
