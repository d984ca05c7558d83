"""Benchmark decontamination by winnowed word fingerprints.

Both sides are reduced to fingerprints: hashes of ``GRAM`` consecutive words,
of which the smallest in every ``SPAN - GRAM + 1`` neighbours is kept.  Any
``SPAN`` words that a document shares with a benchmark item then leave at least
one common fingerprint, so the join on fingerprints misses nothing.  The
documents it finds are extended to the exact words that the item covers.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_rows
from escrutinio.llm.stages import add_findings

SPAN = 10
GRAM = 5

# ASCII letters in lower case, digits and all bytes above ASCII make words.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else b if b >= 128 else 32 for b in range(256)
)


def split_words(data: bytes | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return (data or b"").translate(_WORD_BYTES).split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Mixed 64-bit hash of every ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for shift in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[shift : len(words) - size + 1 + shift]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def fingerprints(words: list[bytes], short: tuple[int, ...], whole: bool) -> np.ndarray:
    """Distinct fingerprints of a text.

    ``short`` lists the lengths below ``SPAN`` for which every gram of exactly
    that length is kept: items that short are one window.  ``whole`` marks an
    item, whose own short window is its only fingerprint.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if whole and 0 < len(words) < SPAN:
        return gram_hashes(hashes, len(words)).view(np.int64)
    found = []
    grams = gram_hashes(hashes, GRAM)
    width = SPAN - GRAM + 1
    if len(grams) >= width:
        windows = np.lib.stride_tricks.sliding_window_view(grams, width)
        found.append(grams[np.unique(windows.argmin(axis=1) + np.arange(len(windows)))])
    found += [gram_hashes(hashes, size) for size in short]
    return np.unique(np.concatenate(found)).view(np.int64) if found else np.empty(0, np.int64)


def covered_words(words: list[bytes], items: list[tuple[object, list[bytes]]]) -> tuple[int, set]:
    """Words of a document inside any window of the items, and the items that occur."""
    windows: dict[tuple, set] = {}
    for item_id, item in items:
        size = min(SPAN, len(item))
        for at in range(len(item) - size + 1 if size else 0):
            windows.setdefault(tuple(item[at : at + size]), set()).add(item_id)
    firsts = {window[0] for window in windows}
    sizes = sorted({len(window) for window in windows})
    hit = bytearray(len(words))
    found: set = set()
    for at, word in enumerate(words):
        if word in firsts:
            for size in sizes:
                ids = windows.get(tuple(words[at : at + size]))
                if ids:
                    hit[at : at + size] = b"\1" * size
                    found |= ids
    return sum(hit), found


def _fingerprint_rows(frame: DataFrame, keys: list[str], text: str, short: tuple[int, ...], whole: bool) -> DataFrame:
    def start():
        return lambda *row: (*row[:-1], fingerprints(split_words(row[-1]), short, whole))

    kinds = {key: dict(frame.dtypes)[key] for key in keys}
    rows = map_rows(frame.select(*keys, F.col(text).cast("binary")), {**kinds, "prints": "array<bigint>"}, start)
    return rows.select(*keys, F.explode("prints").alias("print"))


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items found.

    A window is ``SPAN`` consecutive words of an item, or all words of a shorter
    one.  Null and empty texts have no words and match nothing; an item without
    an id still marks words but is not counted.  Repeated items count once.
    The join on fingerprints is a plain equi-join: Spark broadcasts the
    benchmark side only below its own size threshold and shuffles otherwise.
    """
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).cast("binary").alias("item_text")
    ).dropDuplicates()
    lengths = map_rows(items.select("item_text"), {"n": "int"}, lambda: lambda text: (len(split_words(text)),))
    # At most SPAN - 1 different values.
    short = tuple(sorted(row.n for row in lengths.where(f"n > 0 AND n < {SPAN}").distinct().collect()))

    item_prints = _fingerprint_rows(
        items.withColumn("body", F.col("item_text")), ["item_id", "item_text"], "body", short, True
    )
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    found = (
        _fingerprint_rows(docs, ["doc_id"], "text", short, False)
        .join(item_prints, "print")
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(F.collect_set(F.struct("item_id", "item_text")).alias("items"))
        .select("found_in", F.col("items.item_id").alias("ids"), F.col("items.item_text").alias("texts"))
    )

    def start():
        def extend(doc_id, text, ids, texts):
            words = split_words(text)
            n_hit, which = covered_words(words, list(zip(ids, map(split_words, texts)))) if ids else (0, set())
            names = sorted(which - {None})
            return doc_id, len(words), n_hit, len(names), sha256(",".join(names).encode()).hexdigest(), n_hit > 0

        return extend

    return map_rows(
        add_findings(docs, "doc_id", found, "found_in").select("doc_id", "text", "ids", "texts"),
        {
            id_column: "bigint",
            "n_words": "bigint",
            "n_hit": "bigint",
            "n_items": "bigint",
            "items_sha256": "string",
            "contaminated": "boolean",
        },
        start,
    )
