"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return
documents with the columns they came with, of any name and type, and one more: a
number of each row's own.  Document ids can be null or repeated, so the stages
decide and join on that number.  It is known by a mark in the column's metadata,
not by its name.  Of copies, the row with the smallest number stays.

Documents with a null or empty text fail the quality rules and go in the first
stage; each later stage keeps such rows.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.llm.decontaminate import benchmark_overlap
from escrutinio.llm.linechunks import drop_repeated_chunks
from escrutinio.llm.neardup import near_duplicates
from escrutinio.llm.packing import pack_documents
from escrutinio.llm.quality import quality_rules
from escrutinio.sinks import settle
from escrutinio.sources.tables import read_table


MARK = {"numbers_rows": True}


def _row_number(docs: DataFrame) -> str | None:
    """Name of the column that numbers the rows, if there is one."""
    return next((column.name for column in docs.schema if column.metadata == MARK), None)


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, under a name that no other column has."""
    taken, name = {column.lower() for column in docs.columns}, "row_number"
    while name in taken:
        name += "_"
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata=MARK))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with row numbers, and their column; new ones are written, so that every later read finds the same."""
    if not _row_number(docs):
        docs = settle(_numbered(docs), "documents")
    return docs, _row_number(docs)


def _like(docs: DataFrame, columns: dict[str, Column]) -> list[Column]:
    """``columns`` in the order, with the types and the marks of those of ``docs``."""
    return [columns[c.name].cast(c.dataType).alias(c.name, metadata=c.metadata) for c in docs.schema]


def _without(docs: DataFrame, row: str, verdicts: DataFrame, rejected: Column) -> DataFrame:
    """Documents that no rejected verdict names; the removed are the fewer, so only their numbers move."""
    gone = settle(verdicts.where(rejected).select(F.col(row).alias("gone")), "removed")
    return docs.join(gone, docs[row] == gone["gone"], "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word and compression rules."""
    if not _row_number(docs):  # read once here, so the numbers are written with the result
        docs = _numbered(docs)
    rated = quality_rules(docs, carry=tuple(docs.columns)).where("kept")
    return rated.select(_like(docs, {name: F.col(f"carried_{at}") for at, name in enumerate(docs.columns)}))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that another one holds first.

    A document of which nothing is left is a copy and goes; ``n_chars`` follows the text.
    """
    docs, row = _keyed(docs)
    others = [name for name in docs.columns if name not in (row, "text")]
    # Only its own columns have the operator's names here, whatever the documents' are called.
    plain = docs.select(F.col(row).alias("doc_id"), "text", *(F.col(name).alias(f"other_{at}") for at, name in enumerate(others)))
    left = drop_repeated_chunks(plain, carry=tuple(plain.columns[2:])).where("text IS NULL OR text <> '' OR n_removed_lines = 0")
    columns = {name: F.col(f"carried_{at}") for at, name in enumerate(others)} | {row: F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.length("text")
    return left.select(_like(docs, columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    docs, row = _keyed(docs)
    return _without(docs, row, near_duplicates(docs.select(row, "text"), row), ~F.col("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    docs, row = _keyed(docs)
    found = benchmark_overlap(docs.select(row, "text"), read_table(spark, folder, "benchmark"), row)
    return _without(docs, row, found, F.col("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of the remaining documents in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
