"""Writers: JSON lines, tab-separated text and log tables.

Every writer takes its target location as an argument and never writes over a
table it reads from.  ``versions`` holds the writer that replaces parts of a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.session import work_location

def settle(frame: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``frame`` to the shared folder, in parts ``by`` its last columns, and read it back.

    What follows then survives lost executors without repeating the work, and
    Spark knows the table's size when it chooses joins.
    """
    place = work_location(frame.sparkSession, name)
    frame.write.partitionBy(*by).parquet(place)
    return frame.sparkSession.read.schema(frame.schema).parquet(place)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 JSON lines, null fields kept, into a new location.

    Fails when ``path`` already exists: output is never appended to.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_tsv(df: DataFrame, path: str, columns: list[str], order: list[str]) -> None:
    """Write ``columns`` tab-separated, without header, quoting or escaping, into a new location.

    The rows are in ``order`` from the first file to the last.
    """
    text = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns]).alias("value")
    df.orderBy(*order).select(text).write.mode("errorifexists").text(path)


def append_log_records(df: DataFrame, path: str) -> None:
    """Append key/value records to a log table (Parquet), as a topic would hold them."""
    df.write.mode("append").parquet(path)
