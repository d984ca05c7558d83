"""Importance resampling against a plain version over the same texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

from escrutinio.llm import resampling

TEXTS = [
    "Gravity pulls the apple; the apple falls. " * 4, "the cat and the dog " * 8, None, "", " .,- ", "one", "Two words",
    "ÀÉ İstanbul ñandú 12a\x1cb\x7fc 漢字, 漢字 " * 5, "the apple falls to the ground " * 30, "x " * 19, "x " * 20,
]
TARGET = ["The apple falls", None, "", "gravity pulls"]


def features(text):
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = [word for word in re.split("[\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered) if word]
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_version(texts, target, percent):
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10000
    have = Counter(bucket(f) for text in texts for f in features(text)[1])
    want = Counter(bucket(f) for text in target for f in features(text)[1])
    s, t = sum(have.values()) + 10000, sum(want.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * s / ((have[b] + 1) * t)))
    rows, long_enough = {}, []
    for doc_id, text in enumerate(texts):
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if len(words) >= 20:
            long_enough.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(long_enough)[: percent * len(long_enough) // 100], 1):
        rows[doc_id][3] = rank
    return rows


def test_draws_equal_the_plain_version(spark):
    texts = TEXTS * 6
    frame = spark.createDataFrame([(i, text, i, "w") for i, text in enumerate(texts)], "doc_id bigint, text string, n_words int, weight string")
    target = spark.createDataFrame([(text,) for text in TARGET], "text string")
    found = resampling.resample_documents(frame.repartition(4), target, percent=50).collect()
    assert {row.doc_id: list(row)[1:] for row in found} == plain_version(texts, TARGET, 50)


def test_texts_longer_than_a_part_are_handled_whole(monkeypatch):
    monkeypatch.setattr(resampling, "PART_BYTES", 50)
    parts = list(resampling.text_parts(resampling.pa.array(TEXTS)))
    assert len(parts) > 3 and [text for part in parts for text in part.to_pylist()] == TEXTS


def test_no_documents_and_no_target(spark):
    schema = "doc_id bigint, text string"
    empty = spark.createDataFrame([], schema)
    some = spark.createDataFrame([(1, "a b " * 20), (None, None), (1, "a b " * 20)], schema)
    assert resampling.resample_documents(empty, some).collect() == []
    found = resampling.resample_documents(some, empty, percent=100).collect()
    assert sorted((row.rank or 0) for row in found) == [0, 1, 2]
