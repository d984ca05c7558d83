"""Components of large graphs, and groups that are dealt out in bounded parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.sinks import settle

# Bits of the map that stands for a set of ids: 16 MB, whatever the number of ids.
MAP_BITS = 1 << 27


def _with_mark(frame: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    """Add ``marked``: true where ``column`` is among ``ids``, and for a few other rows."""
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(MAP_BITS)) + 1
    marks = ids.select(place(ids.columns[0]).alias("place"))
    maps = (
        marks.select(F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("at"))
        .repartition("bucket")  # places are smaller than the maps made from them
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
    )
    at = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    joined = frame.join(F.broadcast(maps), F.bitmap_bucket_number(place(column)) == F.col("bucket"), how)
    return joined.select(*frame.columns, F.coalesce(marked, F.lit(False)).alias("marked"))


def likely_members(frame: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose ``column`` is among ``ids`` (one column), and a few others.

    Use it before a join that would shuffle long rows only to drop most of them.
    The ids are marked in a bit map of fixed size, which is what Spark
    broadcasts; the more ids, the more other rows stay, and none is ever lost.
    """
    return _with_mark(frame, column, ids, "inner").where("marked").drop("marked")


def add_findings(documents: DataFrame, key: str, findings: DataFrame, of: str) -> DataFrame:
    """Documents with the columns of ``findings``, which has at most one row per document, named in ``of``.

    A left join in which only the texts of documents that have findings move.
    The others get nulls where they lie.  Null keys match each other.
    """
    findings = settle(findings, "findings")
    marked = _with_mark(documents, key, findings.select(of), "left")
    moved = marked.where("marked").join(findings, F.col(key).eqNullSafe(F.col(of)), "left")
    others = [F.lit(None).cast(column.dataType).alias(column.name) for column in findings.schema]
    return moved.drop("marked").unionByName(marked.where("NOT marked").drop("marked").select("*", *others))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of the undirected links ``(a, b)``.

    Returns ``(node, component)`` for the nodes that have links.  Each pass hangs
    every node's neighbours under the smallest one, first the larger, then the
    smaller ones; the number of passes grows with the logarithm of the longest
    path.  Minima are combined before the shuffle, so a hub with very many links
    does not meet in one task.
    """
    links = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    print_of = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    seen = print_of(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = (
            both.where("b > a")
            .join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        own = least.select("a", F.col("least").alias("b"))
        links = settle(smaller.unionByName(own).distinct(), "links")
        now = print_of(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def split_groups(members: DataFrame, key: str, node: str, limit: int) -> DataFrame:
    """Members of groups of two or more, with large groups dealt out in pairs of blocks.

    A group of at most ``limit`` members stays whole.  A larger one is cut into
    blocks of about half that size, and every pair of blocks meets in one part,
    so that no task holds more than ``limit`` members and no pair is missed.
    Adds the column ``part``.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    half = max(1, limit // 2)
    blocks = F.when(F.col("size") <= limit, 1).otherwise(F.ceil(F.col("size") / half)).cast("int")
    mine = F.pmod(F.xxhash64(node), F.col("blocks")).cast("int")
    return (
        members.join(sizes, key)
        .withColumn("blocks", blocks)
        .withColumn("block", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("part", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .drop("size", "blocks", "block", "other")
    )
