"""Importance resampling: draw documents that look like a target collection.

A document's features are its words and pairs of neighbouring words, hashed into
buckets.  A bucket's gain is the log of how much likelier it is in the target
than in the documents; a document weighs the mean gain of its features.  Gumbel
noise from the document's id turns the highest weights into a random draw
without replacement, the same in every run.

Texts are handled by Arrow kernels, a batch of rows at a time: words become
indices into the batch's dictionary, pairs are shifted indices, and only the
distinct words and pairs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.numbering import number_rows
from escrutinio.session import configure
from escrutinio.sinks import settle

BUCKETS = 10_000
# What parts words: every ASCII character but letters and digits.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Texts of a batch are handled together up to so many bytes.
PART_BYTES = 1 << 24


def text_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of bounded size; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield texts.slice(at, end - at)
        at = end


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features, those of one text together, and the number of words of each text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    text_of = pc.list_parent_indices(lists).to_numpy()
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")  # a text that begins or ends between words gives empty ones
    text_of, words = text_of[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    index, known = words.indices.to_numpy().astype(np.int64), [word.encode() for word in words.dictionary.to_pylist()]

    hashes = [zlib.crc32(word) for word in known]
    opened = [zlib.crc32(b" ", value) for value in hashes]  # a checksum goes on from the one before it
    paired = text_of[1:] == text_of[:-1]
    pairs = pa.array((index[:-1] * len(known) + index[1:])[paired]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(known)))
    pair_hashes = [zlib.crc32(known[b], opened[a]) for a, b in zip(first.tolist(), second.tolist())]

    to_bucket = lambda values: pa.array(np.array(values, np.int64) % BUCKETS)
    singles = to_bucket(hashes).take(words.indices).to_numpy()
    doubles = to_bucket(pair_hashes).take(pairs.indices).to_numpy()
    owner = np.concatenate([text_of, text_of[1:][paired]])
    order = np.argsort(owner, kind="stable")
    return np.concatenate([singles, doubles])[order], np.bincount(text_of, minlength=len(texts))


def bucket_counts(frame: DataFrame, text_column: str) -> np.ndarray:
    """Features of all texts in every bucket.  Each task sends one count a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_parts(batch.column(0)):
                total += np.bincount(feature_buckets(texts)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    counts = frame.select(F.col(text_column).cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log-likelihood ratio of every bucket, with one feature added to each, rounded down."""
    s, t = float(counts.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(counts.tolist(), target.tolist())])


def gumbel_noise(id_column: Column, seed: int) -> Column:
    """1,000 times Gumbel noise that follows from the id alone, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_documents(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those most like ``target``.

    Returns every document's ``doc_id, n_features, weight, score`` and ``rank``:
    its place in the draw, null when it was not drawn.  Null and empty texts have
    no features and weight 0.  Of equal scores the smaller id is drawn first;
    rows that share an id are documents of their own.
    """
    spark = configure(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, text_column), bucket_counts(target, target_column))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for texts in text_parts(batch.column(1)):
                buckets, words = feature_buckets(texts)
                features = words + np.maximum(words - 1, 0)
                total = np.zeros(len(words), np.int64)
                filled = features > 0
                starts = (np.cumsum(features) - features)[filled]
                if len(starts):
                    total[filled] = np.add.reduceat(gains[buckets], starts)
                sizes.append(words)
                weights.append(total // np.maximum(features, 1))
            if sizes:
                words = np.concatenate(sizes)
                columns = [batch.column(0), words, words + np.maximum(words - 1, 0), np.concatenate(weights)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "n_words", "n_features", "weight"])

    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    weighed = texts.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    scored = settle(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = number_rows(scored, [eligible.desc(), F.desc("score"), "doc_id"], "place")
    return ranked.select(
        F.col("doc_id").alias(id_column),
        "n_features",
        "weight",
        "score",
        F.when(F.col("place") <= drawn, F.col("place")).alias("rank"),
    )
