"""Line deduplication with content-defined chunks.

Every line that holds text begins a chunk.  A long chunk, and any two chunks in
a row, are a window, named by a rolling hash over the hashes of its lines.  So a
repeated passage is found from its first line to its last wherever it stands.
Hashes that occur once are left out early; among the others, grouping by the
window's own bytes decides which windows are equal.  Chunks that lie in a
repeated window are removed except where it occurs first.
"""

from __future__ import annotations

from itertools import pairwise

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_partitions, map_rows
from escrutinio.llm.stages import add_findings, likely_members
from escrutinio.sinks import settle

# Bytes from which a single line is a passage of its own.
LONG_LINE = 200


def line_chunks(text: str) -> list[str]:
    """Pieces that together make up the text: each line that holds text, with the blank lines after it."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    starts = [at for at, line in enumerate(lines) if line and not line.isspace()]
    starts[:1] = [0]
    return ["".join(lines[begin:end]) for begin, end in pairwise([*starts, len(lines)])]


def windows(chunks: list[str]) -> list[tuple[int, int, int, str]]:
    """First chunk, last chunk, rolling hash and text of every window."""
    found, before, last, was_long = [], "", 0, False
    for at, chunk in enumerate(chunks):
        data = (line := chunk.strip()).encode()
        own, is_long = xxhash.xxh3_64_intdigest(data), len(data) >= LONG_LINE
        if is_long:
            found.append((at, at, own >> 1, line))
        # Two long lines are found one by one.
        if at and not (is_long and was_long):
            rolled = (last * 0x9E3779B97F4A7C15 + own) & 0xFFFFFFFFFFFFFFFF
            found.append((at - 1, at, rolled >> 1, f"{before}\n{line}"))
        before, last, was_long = line, own, is_long
    return found


def repeated_windows(text_windows: list[tuple[int, int, int, str]], foreign: set[int]) -> list[tuple[int, int]]:
    """First and last chunk of the windows to remove: those numbered in ``foreign``, and all later copies."""
    # Where the copy that stays ends; one that overlaps it is part of it.
    ends: dict[str, int] = {}
    found = []
    for number, (first, last, _, body) in enumerate(text_windows):
        if ends.setdefault(body, -1 if number in foreign else last) < first:
            found.append((first, last))
    return found


def _window_hashes(docs: DataFrame) -> DataFrame:
    """Rolling hashes of the windows, once per document."""

    def start():
        return lambda rows: ((key,) for (text,) in rows for key in {window[2] for window in windows(line_chunks(text))})

    return map_partitions(docs.select("text"), {"key": "bigint"}, start)


def _window_rows(docs: DataFrame) -> DataFrame:
    """Windows with their numbers and rolling hashes, once per document."""

    def start():
        def run(rows):
            for doc, text in rows:
                seen = set()
                for number, (_, _, key, body) in enumerate(windows(line_chunks(text))):
                    if body not in seen:
                        seen.add(body)
                        yield doc, number, key, body

        return run

    kinds = {"doc": "bigint", "number": "int", "key": "bigint", "body": "string"}
    return map_partitions(docs.select("doc", "text"), kinds, start)


def drop_repeated_chunks(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: its text without the passages that stand elsewhere first.

    A passage is two or more lines in a row, or one line of at least
    ``LONG_LINE`` bytes; other single lines never go.  Blank lines and the white
    space around a line don't count.  Each window of a passage belongs to the
    smallest id that holds it, where its first occurrence stays, so a copy of
    every removed line stays.  Null and empty texts stay as they are.  Rows with
    an equal id must hold equal texts; rows with a null id are told apart by
    their text.  Columns named in ``carry`` follow as ``carried_0``,
    ``carried_1`` and so on.
    """
    others = [F.col(name).alias(f"carried_{at}") for at, name in enumerate(carry)]
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *others)
    docs = docs.withColumn("doc", F.coalesce("id", F.xxhash64("text")))
    filled = docs.where("text IS NOT NULL")
    again = _window_hashes(filled).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Only windows whose hash occurs again are shuffled with their bytes.
    shared = likely_members(_window_rows(filled), "key", settle(again, "hashes"))
    owners = shared.groupBy("body").agg(F.min("doc").alias("owner"), F.count("*").alias("n")).where("n > 1")
    # From here on two hashes stand for the window's bytes.
    hashes = [F.xxhash64("body").alias("h1"), F.xxhash64(F.lit(1), "body").alias("h2")]
    owners = settle(owners.select(*hashes, "owner"), "chunks")
    foreign = (
        shared.select("doc", "number", *hashes)
        .join(owners, ["h1", "h2"])
        .where("doc <> owner")
        .groupBy(F.col("doc").alias("holder"))
        .agg(F.collect_list("number").alias("foreign"))
    )

    def start():
        def drop(doc_id, text, foreign, *carried):
            if text is None:
                return doc_id, 0, 0, 0, None, *carried
            chunks, n_lines = line_chunks(text), text.count("\n") + 1
            found = repeated_windows(windows(chunks), set(foreign or ()))
            if not found:
                return doc_id, n_lines, 0, 0, text, *carried
            gone = {at for first, last in found for at in range(first, last + 1)}
            rest = "".join(chunk for at, chunk in enumerate(chunks) if at not in gone)
            if len(chunks) - 1 in gone:
                rest = rest.removesuffix("\n")
            n_left = rest.count("\n") + 1 if rest else 0
            return doc_id, n_lines, n_lines - n_left, len(gone), rest, *carried

        return drop

    joined = add_findings(docs, "doc", foreign, "holder")
    kinds = dict(documents.dtypes)
    columns = {
        id_column: "bigint",
        "n_lines": "bigint",
        "n_removed_lines": "bigint",
        "n_removed_chunks": "bigint",
        text_column: "string",
        **{f"carried_{at}": kinds[name] for at, name in enumerate(carry)},
    }
    carried = [f"carried_{at}" for at in range(len(carry))]
    return map_rows(joined.select("id", "text", "foreign", *carried), columns, start)
