"""Harmonic packing of tokenised documents into fixed-length sequences.

A class holds pieces of one length that fit a sequence a fixed number of times
with almost no padding: the whole capacity, halves, thirds, and so on.  Every
document is cut into as few such lengths as possible.  A sequence of a class is
full after its fixed number of pieces, so a piece's sequence and offset follow
from its number within the class alone: workers number their own pieces, and
only their counts per class are ever brought together.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from escrutinio.llm.rows import map_partitions
from escrutinio.llm.words import space_words
from escrutinio.session import work_location

CAPACITY = 2048
END_ID = 1
CACHED_WORDS = 600_000
# An ASCII mark after a letter, where the tokenizer always cuts; marks are rarer, so they are looked for first.
# In lower case, İ ends with a combining dot, which the tokenizer joins with the mark.
_MARK_AFTER_LETTER = re.compile(r"[!-/:-@\[-`{-~](?<=[^\W\d_İ].)")


@lru_cache(maxsize=4)
def class_lengths(capacity: int, padding: float = 0.01) -> tuple[int, ...]:
    """Lengths whose fixed number per sequence leaves at most that share of padding, longest first."""
    return tuple(n for n in range(capacity, 0, -1) if capacity % n <= padding * capacity)


@lru_cache(maxsize=4)
def cuts(capacity: int) -> list[tuple[int, ...]]:
    """For every length up to the capacity, the fewest class lengths that add up to it, longest first."""
    best: list[tuple[int, ...]] = [()]
    for total in range(1, capacity + 1):
        best.append(
            min(((n, *best[total - n]) for n in class_lengths(capacity) if n <= total), key=lambda c: (len(c), -c[0]))
        )
    return [tuple(sorted(cut, reverse=True)) for cut in best]


class WordEncoder:
    """Token ids of whole texts as little-endian bytes, built from a cache of words.

    The tokenizer never joins characters across white space, nor letters with
    the marks after them, so the ids of a text are those of its parts in order.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        # Ids that end a word: they part the ids of many words encoded at once.
        closing = [number for token, number in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[closing] = True

    def __call__(self, text: str) -> bytes:
        if "<|" not in text:  # such text may name a special token, which must stay whole
            text = _MARK_AFTER_LETTER.sub(r" \g<0>", text)
            if _is_latin(text):
                text = text.lower()
        words = space_words(text)
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:  # some words are new
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            new = set(words).difference(self.known)
            self._learn_stems([word for word in new if word.isalpha()])
            self._learn_each([word for word in new if not word.isalpha()])
        return b"".join(map(self.known.__getitem__, words))

    def _learn_stems(self, stems: list[str]) -> None:
        if not stems:
            return None
        joined = self.tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(stems):  # a letter that the tokenizer takes apart
            return self._learn_each(stems)
        data, at = ids.tobytes(), 0
        for stem, end in zip(stems, (4 * ends).tolist()):
            self.known[stem] = data[at:end]
            at = end

    def _learn_each(self, words: list[str]) -> None:
        for word, encoded in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()


def _is_latin(text: str) -> bool:
    """True where lower case is the same to Python and to the tokenizer: no character beyond Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, shared by the tasks that it runs."""
    return WordEncoder(path)


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece of a document: where it starts, and its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file; by default ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names.  A document is its token ids and an
    end id, so an empty or null text still gives one piece.  Offsets in a
    sequence are gapless; only its end is padded.
    """
    spark = documents.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def start():
        encode, plan, worker = _encoder(path), cuts(capacity), TaskContext.get().partitionId()

        def pieces(rows):
            seen: Counter = Counter()
            for doc_id, text in rows:
                ids = encode(text or "") + END_ID.to_bytes(4, "little")
                tokens, at = len(ids) // 4, 0
                for length in (capacity,) * (tokens // capacity) + plan[tokens % capacity]:
                    crc = zlib.crc32(ids[4 * at : 4 * (at + length)])
                    yield doc_id, at, length, crc, tokens, worker, seen[length]
                    seen[length] += 1
                    at += length

        return pieces

    columns = {
        "doc_id": "bigint",
        "start": "bigint",
        "length": "bigint",
        "ids_crc32": "bigint",
        "doc_tokens": "bigint",
        "worker": "bigint",
        "number": "bigint",
    }
    # Written once: the numbers of a worker must not change between the count and the join.
    place = work_location(spark, "pieces")
    map_partitions(documents.select(id_column, text_column), columns, start).write.parquet(place)
    pieces = spark.read.parquet(place)

    # One row per worker and class: running totals turn worker numbers into class numbers.
    before = Window.partitionBy("length").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy("length", "worker").agg(F.count("*").alias("n"))
    offsets = totals.select("length", "worker", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One count per class; the pieces left over from full sequences are fewer than a sequence holds.
    counts = {row.length: row.n for row in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rest = spark.createDataFrame(
        place_leftovers(counts, capacity), "length bigint, number bigint, rest_id bigint, rest_offset bigint"
    )

    per_sequence = F.floor(F.lit(capacity) / F.col("length")).cast("bigint")
    # The class in the low part keeps sequences of different classes apart; no class has length 0.
    sequence = F.floor(F.col("number") / per_sequence) * (capacity + 1) + F.col("length")
    return (
        pieces.join(offsets, ["length", "worker"])
        .withColumn("number", F.col("before") + F.col("number"))
        .join(F.broadcast(rest), ["length", "number"], "left")
        .select(
            F.col("doc_id").alias(id_column),
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            F.coalesce(F.col("rest_id") * (capacity + 1), sequence).cast("bigint").alias("sequence_id"),
            F.coalesce("rest_offset", F.col("number") % per_sequence * F.col("length")).cast("bigint").alias("offset"),
        )
    )


def place_leftovers(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Put the pieces beyond each class's last full sequence together, longest first, each where it first fits.

    Returns (length, number in its class, sequence, offset) for each of them.
    Their number depends on the capacity alone, never on the documents.
    """
    filled: list[int] = []
    placed = []
    for length in sorted(counts, reverse=True):
        at = 0
        for number in range(counts[length] - counts[length] % (capacity // length), counts[length]):
            while at < len(filled) and filled[at] + length > capacity:
                at += 1
            if at == len(filled):
                filled.append(0)
            placed.append((length, number, at, filled[at]))
            filled[at] += length
    return placed
