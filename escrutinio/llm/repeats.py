"""Exact repeated text: a logarithmic family of suffix arrays.

Every string of ``SPAN`` bytes contains one anchor, the position with the least
hash among those that fit it.  Equal strings have equal anchors, so the corpus
is cut into runs of neighbouring strings with a common anchor, and only runs
whose anchor text occurs more than once are looked at again.  Runs that are
equal as a whole repeat as a whole.  The others, which lie at the edges of
copied passages, go to tasks by anchor.  There each arriving batch gets its own
suffix array, is merge-scanned against the arrays built before, and arrays of
similar size are merged, so that their number stays logarithmic.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_partitions, map_rows
from escrutinio.llm.stages import settle

SPAN = 200
GRAM = 32
SEGMENT_BITS = 21
SEGMENT = (1 << SEGMENT_BITS) - SPAN
# Suffixes that one task's arrays should hold, and those gathered into one batch.
TASK_SUFFIXES = 400_000
BATCH_SUFFIXES = 50_000
# An anchor with more different runs than this is dealt out in slices.
LARGE_ANCHOR = 2_000
SLICE = 16


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd factor and of its inverse."""
    factor = 0x9E3779B97F4A7C15
    powers = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        steps = np.full(1 << SEGMENT_BITS, base, np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64), *powers


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Mixed hash of every ``GRAM`` bytes, from differences of running sums."""
    values, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * inverse[: len(data)], out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * powers[: len(data) - GRAM + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima running up and down in blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values.max(), values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1 : width - 1 + n])


def anchored_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of string starts with a common anchor: first start, number, anchor, its hash, hash of the run's text."""
    found = []
    for base in range(0, len(text) - SPAN + 1, SEGMENT):
        data = np.frombuffer(text, np.uint8)[base : base + SEGMENT + SPAN - 1]
        hashes = gram_hashes(data)
        low = np.uint64((1 << SEGMENT_BITS) - 1)
        # The position in the low bits lets the first of equal hashes win.
        ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (sliding_minimum(ranked, SPAN - GRAM + 1) & low).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        sizes = np.diff(np.append(starts, len(anchors)))
        at = anchors[starts]
        found.append((starts + base, sizes, at + base, hashes[at].view(np.int64)))
    if not found:
        none = np.empty(0, np.int64)
        return none, none, none, none, none
    starts, sizes, at, keys = map(np.concatenate, zip(*found))
    view, ends = memoryview(text), starts + sizes + (SPAN - 1)
    hashed = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
    return starts, sizes, at, keys, np.array(hashed, np.uint64).view(np.int64)


class SuffixFamily:
    """Suffix arrays of growing size over strings of ``SPAN`` bytes.

    A level holds different strings in order, each with the document and start
    where it was first seen and whether it was seen again.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Add a batch; returns the places of its strings that were seen before."""
        order = np.argsort(strings, kind="stable")
        strings, places = strings[order], places[order]
        new = np.concatenate([[True], strings[1:] != strings[:-1]])
        seen_again = np.append(~new[1:], False)[new]
        repeated = [places[~new]]
        strings, places = strings[new], places[new]
        for level, _, again in self.levels:
            at = np.minimum(np.searchsorted(level, strings), len(level) - 1)
            known = level[at] == strings
            again[at[known]] = True
            repeated.append(places[known])
            strings, places, seen_again = strings[~known], places[~known], seen_again[~known]
        if len(strings):
            self.levels.append((strings, places, seen_again))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            strings, places, again = (np.concatenate(pair) for pair in zip(self.levels.pop(), self.levels.pop()))
            order = np.argsort(strings, kind="stable")
            self.levels.append((strings[order], places[order], again[order]))
        return np.concatenate(repeated)

    def seen_again(self) -> np.ndarray:
        """Places of the strings that a later one equalled."""
        return np.concatenate([np.empty((0, 2), np.int64), *(places[again] for _, places, again in self.levels)])


def _spans(places: np.ndarray):
    """Rows (document, first byte, end) of the text that strings starting at ``places`` cover."""
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    breaks = (np.diff(places[:, 0]) != 0) | (np.diff(places[:, 1]) > SPAN)
    firsts = np.concatenate([[True], breaks]) if len(places) else np.empty(0, bool)
    lasts = np.concatenate([breaks, [True]]) if len(places) else firsts
    return zip(places[firsts, 0].tolist(), places[firsts, 1].tolist(), (places[lasts, 1] + SPAN).tolist())


def _search_runs():
    """Worker function over runs ``(doc, start, size, value)``: the spans whose strings occur again."""

    def run(rows):
        family, strings, places, waiting = SuffixFamily(), [], [], 0

        def flush():
            nonlocal strings, places, waiting
            repeated = family.add(np.concatenate(strings), np.concatenate(places))
            strings, places, waiting = [], [], 0
            return _spans(repeated)

        for doc, start, size, value in rows:
            windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(value, np.uint8), SPAN)
            strings.append(np.ascontiguousarray(windows).view(f"S{SPAN}").ravel())
            places.append(np.column_stack([np.full(size, doc), np.arange(start, start + size)]))
            waiting += size
            if waiting >= BATCH_SUFFIXES:
                yield from flush()
        if waiting:
            yield from flush()
        yield from _spans(family.seen_again())

    return run


def _cut_runs():
    """Worker function over documents with wanted runs: their texts, in slices for large anchors.

    A slice holds the starts at fixed distances from the anchor, and goes to a
    task by the bytes that all of them cover.
    """

    def run(rows):
        for doc, text, starts, sizes, anchors, keys, large in rows:
            for start, size, anchor, key, is_large in zip(starts, sizes, anchors, keys, large):
                if not is_large:
                    yield key, doc, start, size, text[start : start + size + SPAN - 1]
                    continue
                at = start
                while at < start + size:
                    slot = anchor + (at - anchor) // SLICE * SLICE
                    end = min(slot + SLICE, start + size)
                    core = xxhash.xxh3_64_intdigest(text[slot + SLICE - 1 : slot + SPAN])
                    yield core - (1 << 63), doc, at, end - at, text[at : end + SPAN - 1]
                    at = end

    return run


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``(doc, first, end)`` of documents ``(doc, text)`` that strings occurring elsewhere cover."""

    def find():
        return lambda doc, text: (doc, *anchored_runs(text))

    kinds = {"doc": "bigint", **dict.fromkeys(("start", "size", "anchor", "key", "whole"), "array<bigint>")}
    names = ["start", "size", "anchor", "key", "whole"]
    runs = (
        map_rows(docs.where(F.length("text") >= SPAN), kinds, find)
        .select("doc", F.explode(F.arrays_zip(*names)).alias("run"))
        .select("doc", *(F.col(f"run.{name}").alias(name) for name in names))
    )
    anchors = runs.groupBy("key").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
    anchors = settle(anchors.where("n > 1").select("key", (F.col("a") != F.col("b")).alias("mixed")), "anchors")
    repeated = settle(runs.join(anchors, "key"), "runs")

    # Runs of an anchor that differ: one of each text, with the number of its copies.
    different = settle(
        repeated.where("mixed")
        .groupBy("key", "whole")
        .agg(F.count("*").alias("copies"), *(F.first(name).alias(name) for name in ("doc", "start", "size", "anchor"))),
        "texts",
    )
    large = different.groupBy("key").agg((F.count("*") > LARGE_ANCHOR).alias("large"))
    wanted = (
        different.join(large, "key")
        .groupBy("doc")
        .agg(*(F.collect_list(name).alias(name) for name in ("start", "size", "anchor", "key", "large")))
    )
    wanted = wanted.withColumn("large", F.transform("large", lambda x: x.cast("bigint")))
    values = map_partitions(
        docs.join(wanted, "doc").select("doc", "text", "start", "size", "anchor", "key", "large"),
        {"key": "bigint", "doc": "bigint", "start": "bigint", "size": "bigint", "value": "binary"},
        _cut_runs,
    )
    suffixes = different.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(suffixes // TASK_SUFFIXES) + 1)
    partial = map_partitions(
        values.repartition(tasks, "key").select("doc", "start", "size", "value"),
        {"doc": "bigint", "first": "bigint", "end": "bigint"},
        _search_runs,
    )
    copied = different.where("copies > 1").select("key", "whole")
    spans = repeated.where("NOT mixed").unionByName(repeated.join(copied, ["key", "whole"], "left_semi"))
    return spans.select(
        "doc", F.col("start").alias("first"), (F.col("start") + F.col("size") + (SPAN - 1)).alias("end")
    ).unionByName(partial)


def merge_spans(firsts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the spans cover."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted(zip(firsts, ends)):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its bytes, those removed, and what is left.

    Removed is every byte covered by a string of ``SPAN`` bytes that also starts
    anywhere else, in this document or another; all copies go.  Matches never
    cross documents.  A null text counts as empty, and texts shorter than
    ``SPAN`` bytes stay whole.  Rows with an equal id must hold equal texts; rows
    with a null id are told apart by their text.  ``kept`` holds the remaining
    bytes, which may begin or end inside a character.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    docs = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    docs = docs.withColumn("doc", F.coalesce("id", F.xxhash64("text")))
    spans = (
        repeated_spans(docs.select("doc", "text"))
        .groupBy(F.col("doc").alias("spans_of"))
        .agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end"))
    )

    def start():
        def cut(doc_id, text, firsts, ends):
            removed = merge_spans(firsts or [], ends or [])
            at, kept = 0, []
            for first, end in removed:
                kept.append(text[at:first])
                at = end
            kept.append(text[at:])
            rest = b"".join(kept)
            return doc_id, len(text), len(text) - len(rest), len(removed), sha256(rest).hexdigest(), rest

        return cut

    joined = docs.join(spans, F.col("doc") == F.col("spans_of"), "left").select("id", "text", "first", "end")
    columns = {
        id_column: "bigint",
        "n_bytes": "bigint",
        "n_removed": "bigint",
        "n_spans": "bigint",
        "kept_sha256": "string",
        "kept": "binary",
    }
    return map_rows(joined, columns, start)
