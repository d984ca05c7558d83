"""Jobs over the crawl workers' vote files (``vote_lines``: one row per line).

Files are cleaned line by line (corrupt lines dropped, split records repaired,
required keys checked), gathered per worker into one consolidated vote set and
summed into the vote tally by department and party.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escrutinio.operators import records as rec
from escrutinio.operators import tally
from escrutinio.session import work_location
from escrutinio.sinks import settle, write_tsv
from escrutinio.sinks.versions import publish_parts, read_parts
from escrutinio.sources.tables import read_table

# Keys a vote record must carry to count in a checked tally.
REQUIRED_VOTE_KEYS = ("nombre_departamento", "nvotos")

CONSOLIDATED_SCHEMA = "file string, first_line_no bigint, record string"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vote_lines")


def worker_of(file_col: str = "file"):
    """The worker a vote file belongs to: the first segment of its path."""
    return F.regexp_extract(F.col(file_col), r"^/*([^/]+)", 1)


def scan_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of the vote files, unchanged."""
    return rec.scan_jsonl(_lines(spark, folder))


def drop_corrupt_lines(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Lines that are one JSON value, written compactly; the other non-blank
    lines are written with their reason to ``rejects_path`` (a new location in
    the shared folder by default)."""
    kept, rejects = rec.split_values(settle(rec.line_values(_lines(spark, folder)), "lineas"))
    rejects.write.mode("errorifexists").parquet(rejects_path or work_location(spark, "lineas_rechazadas"))
    return kept


def repair_split_records(
    spark: SparkSession, folder: str, max_buffer_lines: int = 1000, on_failure: str = rec.SKIP_LINE
) -> DataFrame:
    """Records of the vote files with split records rebuilt."""
    return rec.repair_split_records(_lines(spark, folder), max_buffer_lines, on_failure)


def require_fields(
    spark: SparkSession, folder: str, required: tuple[str, ...] | list[str] = REQUIRED_VOTE_KEYS
) -> DataFrame:
    """Repaired records that hold every required key."""
    return rec.require_fields(rec.repair_split_records(_lines(spark, folder)), list(required))


def fill_missing_fields(
    spark: SparkSession, folder: str, required: tuple[str, ...] | list[str] = REQUIRED_VOTE_KEYS
) -> DataFrame:
    """Repaired object records with absent required keys added as null."""
    return rec.fill_missing_fields(rec.repair_split_records(_lines(spark, folder)), list(required))


def deep_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired records deep-cleaned (trimmed, empty strings and nulls removed)."""
    return rec.deep_clean_records(rec.repair_split_records(_lines(spark, folder)))


def cleaning_stats(
    spark: SparkSession,
    folder: str,
    required: tuple[str, ...] | list[str] = REQUIRED_VOTE_KEYS,
    fill_missing: bool = False,
    max_buffer_lines: int = 1000,
    on_failure: str = rec.SKIP_LINE,
) -> DataFrame:
    """Per vote file: lines read, records kept and the two kinds of drops."""
    outcomes = rec.repair_outcomes(_lines(spark, folder), max_buffer_lines, on_failure)
    return rec.cleaning_stats(outcomes, list(required), fill_missing)


def consolidated_votes(lines: DataFrame) -> DataFrame:
    """``worker, file, first_line_no, record`` for every repaired record."""
    records = rec.repair_split_records(lines)
    return records.select(worker_of().alias("worker"), "file", "first_line_no", "record")


def published_votes(spark: SparkSession, target: str) -> DataFrame:
    """The consolidated vote set at ``target`` as it stands now."""
    return read_parts(spark, target, CONSOLIDATED_SCHEMA, "worker").select("worker", "file", "first_line_no", "record")


def consolidate_votes(
    spark: SparkSession, folder: str, target: str | None = None, workers: list[str] | None = None
) -> DataFrame:
    """Clean every worker's vote files and publish them, one part per worker,
    into ``target`` (a new location in the shared folder by default); returns
    the consolidated set read back.  With ``workers`` only their parts are
    loaded and the others stay; otherwise the files are the whole set."""
    target = target or work_location(spark, "votos_consolidados")
    publish_parts(consolidated_votes(_lines(spark, folder)), target, "worker", workers)
    return published_votes(spark, target)


def publish_shard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish each worker's consolidated votes twice into one target; every
    publication replaces only that worker's part.  Returns the target read back."""
    target = target or work_location(spark, "votos_publicados")
    votes = consolidated_votes(_lines(spark, folder))  # repaired once, read by every publication
    publish_parts(votes, target, "worker")
    publish_parts(votes, target, "worker", [row.worker for row in votes.select("worker").distinct().collect()])
    return published_votes(spark, target)


def republish_worker(
    spark: SparkSession,
    folder: str,
    workers: tuple[str, ...] | None = None,
    rerun: str = r"_reintento\.jsonl$",
    target: str | None = None,
) -> DataFrame:
    """Publish every worker, then the new run of ``workers`` over their old parts.

    The new run is what the files matching ``rerun`` hold, possibly nothing.  By
    default the first two workers by name are published anew.  Returns the
    target read back.
    """
    target = target or work_location(spark, "votos_republicados")
    lines = _lines(spark, folder)
    votes = consolidated_votes(lines)  # repaired once, read by every publication
    publish_parts(votes, target, "worker")
    if workers is None:
        names = lines.select(worker_of().alias("worker")).distinct().orderBy("worker").limit(2)
        workers = tuple(row.worker for row in names.collect())
    for worker in workers:
        publish_parts(votes.filter(F.col("file").rlike(rerun)), target, "worker", [worker])
    return published_votes(spark, target)


def normalize_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vote line that is one JSON object mapped to department, party and votes."""
    kept, _ = rec.drop_corrupt_lines(_lines(spark, folder))
    return tally.normalize_records(kept, "record").select(
        "file", "line_no", "nombre_departamento", "partido", "votos"
    )


def file_tally(lines: DataFrame) -> DataFrame:
    """The vote tally over the repaired records of every vote file."""
    records = rec.repair_split_records(lines)
    return tally.sum_votes(tally.normalize_records(records, "record"), ["nombre_departamento", "partido"])


def clean_and_tally(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean every vote file, publish the consolidated records per worker with
    each file's counters, and write the tally as tab-separated text.

    Writes under ``output`` (a new location in the shared folder by default):
    ``votos_consolidados/`` (JSON lines, one part per worker),
    ``estadisticas/`` (cleaning counters per file) and ``conteo/`` (the tally).  A
    later run into the same output takes the place of all three; read them with
    ``published_votes`` and ``published_tally``.  Returns the tally.
    """
    output = output or work_location(spark, "limpieza_y_conteo")
    # The repair runs once; the consolidated set, the counters and the tally
    # all read its outcomes.
    outcomes = rec.repair_outcomes(_lines(spark, folder))
    records = outcomes.filter(F.col("kind") == "record").select("file", "first_line_no", "last_line_no", "record")
    consolidated = records.select(worker_of().alias("worker"), "file", "first_line_no", "record")
    publish_parts(consolidated, f"{output}/votos_consolidados", "worker")
    publish_parts(rec.cleaning_stats(outcomes, []).withColumn("worker", worker_of()), f"{output}/estadisticas", "worker")
    result = tally.sum_votes(tally.normalize_records(records, "record"), ["nombre_departamento", "partido"])
    write_tsv(
        result,
        f"{output}/conteo/load={time.time_ns():020d}",
        ["nombre_departamento", "partido", "votos"],
        order=["nombre_departamento", "partido"],
    )
    return result


def published_tally(spark: SparkSession, output: str) -> DataFrame:
    """The tab-separated lines of the tally that the latest run of ``clean_and_tally`` wrote."""
    lines = spark.read.schema("line string, load string").text(f"{output}/conteo")
    latest = lines.agg(F.max("load")).first()[0]
    return lines.where(F.col("load") == latest).select("line")


def merge_tally_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum ``DEPARTMENT|PARTY<TAB>votes`` lines built from the normalized vote lines."""
    return tally.merge_tally_pairs(tally.tally_pair_lines(normalize_votes(spark, folder)))


def sorted_tally(spark: SparkSession, folder: str) -> DataFrame:
    """The file tally numbered in department, then party order."""
    return tally.sorted_tally(file_tally(_lines(spark, folder)))


def write_tally_tsv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the file tally as tab-separated text and read the lines back."""
    path = path or work_location(spark, "conteo_tsv")
    write_tsv(
        file_tally(_lines(spark, folder)),
        path,
        ["nombre_departamento", "partido", "votos"],
        order=["nombre_departamento", "partido"],
    )
    return spark.read.text(path).select(F.col("value").alias("line"))


def tally_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The tally from fetched sheets beside the tally from the vote files."""
    from escrutinio.plans.crawl import vote_tally

    return tally.tally_reconciliation(vote_tally(spark, folder), file_tally(_lines(spark, folder)))


# DuckDB SQL over ``vote_lines`` stating what ``scan_jsonl`` returns: lines
# holding something besides Unicode white space.
NON_BLANK_LINES_SQL = """
SELECT DISTINCT file, line_no, line FROM vote_lines
WHERE NOT regexp_matches(line, '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*$')
"""
