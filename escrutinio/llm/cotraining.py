"""Quality classifier by co-training on two views of a document.

One logistic classifier sees the text as hashed words and word pairs, the other
only metadata: source, language and the shape of the text.  Over several rounds
each labels the documents it is surest about among all unlabelled ones, and the
other learns from a sample of them that holds every source alike.  Both are then calibrated on labelled documents kept aside, and
their log-odds are averaged into the score of every document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_rows
from escrutinio.llm.sampling import bounded_sample
from escrutinio.sinks import settle

TEXT_BITS = 16
METADATA_BITS = 10
ROUNDS = 2
# Share of the unlabelled documents that a classifier labels per round.
EXCHANGED = 0.1

Features = tuple[np.ndarray, np.ndarray]


def text_view(data: bytes) -> Features:
    """Hashed words and word pairs with their share of the text, scaled to unit length."""
    words = data.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    buckets, counts = np.unique(np.concatenate([hashes, pairs]) >> np.uint64(64 - TEXT_BITS), return_counts=True)
    weights = np.log1p(counts)
    return buckets.astype(np.int64), weights / max(1e-9, math.sqrt(float(weights @ weights)))


def metadata_view(source: str | None, language: str | None, data: bytes) -> Features:
    """Hashed categories: source, language, length, line length and kinds of characters."""
    size = max(1, len(data))
    letters = np.frombuffer(data, np.uint8)
    upper = int(((letters >= 65) & (letters <= 90)).sum())
    digits = int(((letters >= 48) & (letters <= 57)).sum())
    marks = int((((letters >= 33) & (letters <= 47)) | ((letters >= 58) & (letters <= 64))).sum())
    step = lambda share: min(9, int(20 * share))
    names = (
        f"source={source}",
        f"language={language}",
        f"length={int(math.log2(size))}",
        f"line={int(math.log2(size / (data.count(b'\n') + 1) + 1))}",
        f"upper={step(upper / size)}",
        f"digits={step(digits / size)}",
        f"marks={step(marks / size)}",
    )
    buckets = np.unique([xxhash.xxh3_64_intdigest(name) >> (64 - METADATA_BITS) for name in names])
    return buckets.astype(np.int64), np.full(len(buckets), 1 / math.sqrt(len(buckets)))


@dataclass
class Classifier:
    """Logistic regression on hashed features, with a calibrated scale and shift of its log-odds."""

    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0

    def odds(self, features: Features) -> float:
        buckets, values = features
        return float(self.weights[buckets] @ values) + self.bias

    def calibrated(self, features: Features) -> float:
        return self.scale * self.odds(features) + self.shift


def chance(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def fit(rows: list[Features], labels: list[int], bits: int, epochs: int = 8, rate: float = 2.0) -> Classifier:
    """Stochastic gradient descent; both classes weigh the same in total."""
    model = Classifier(np.zeros(1 << bits))
    share = {label: max(1, labels.count(label)) / max(1, len(labels)) for label in (0, 1)}
    random = np.random.default_rng(3)
    for epoch in range(epochs):
        for i in random.permutation(len(rows)):
            error = (chance(model.odds(rows[i])) - labels[i]) * 0.5 / share[labels[i]]
            step = rate / (1 + epoch) * max(-3.0, min(3.0, error))
            model.weights[rows[i][0]] -= step * rows[i][1]
            model.bias -= 0.05 * step
    return model


def calibrate(model: Classifier, rows: list[Features], labels: list[int], steps: int = 300) -> None:
    """Scale and shift the log-odds so that chances match the labels (smoothed at both ends)."""
    if not rows:
        return
    odds, truth = np.array([model.odds(row) for row in rows]), np.array(labels, float)
    ones = truth.sum()
    target = np.where(truth == 1, (ones + 1) / (ones + 2), 1 / (len(truth) - ones + 2))
    scale, shift = 1.0, 0.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(scale * odds + shift, -30, 30))) - target
        scale -= 0.5 * float((error * odds).mean()) / (1 + float((odds**2).mean()))
        shift -= 0.5 * float(error.mean())
    model.scale, model.shift = max(scale, 1e-3), shift


def collect_views(rows: DataFrame, size: int) -> list[tuple[int, int, tuple[Features, Features]]]:
    """(view, label, both feature views) of at most ``size`` rows, whose features are made in the tasks."""

    def start():
        def features(view, label, text, source, language):
            both = text_view(text), metadata_view(source, language, text)
            return view, label, *(part.astype(kind).tobytes() for one in both for part, kind in zip(one, ("<i4", "<f4")))

        return features

    arrays = dict.fromkeys(["words", "shares", "facts", "weights"], "binary")
    found = map_rows(rows.select("view", "label", "text", "source", "lang"), {"view": "int", "label": "int", **arrays}, start)
    return [
        (view, label, ((np.frombuffer(a, "<i4"), np.frombuffer(b, "<f4")), (np.frombuffer(c, "<i4"), np.frombuffer(d, "<f4"))))
        for view, label, a, b, c, d in sorted(map(tuple, found.limit(size).collect()))
    ]


def surest_documents(scored: DataFrame, ones: float, size: int) -> DataFrame:
    """``doc_id, view, label``: what each classifier labels, at most ``size`` documents each.

    The limits follow from the log-odds of all documents; ``ones`` is the share
    of good ones among the labelled.  Of the documents beyond a limit, every
    source gives one before any gives a second.
    """
    views = ("by_text", "by_metadata")
    shares = F.array(F.lit((1 - ones) * EXCHANGED), F.lit(1 - ones * EXCHANGED))
    limits = scored.agg(*(F.percentile_approx(view, shares, 10_000) for view in views)).first()
    taught = None
    for number, view in enumerate(views):
        low, high = limits[number] or (0.0, 0.0)
        odds = F.col(view)
        bad, good = (odds <= low) & (odds < high) & F.lit(ones < 1), (odds >= high) & (odds > low) & F.lit(ones > 0)
        sure = scored.withColumn("label", F.when(bad, 0).when(good, 1)).where("label IS NOT NULL")
        order = F.xxhash64("doc_id")
        turn = F.row_number().over(Window.partitionBy("label", "source").orderBy(order, "doc_id"))
        some = sure.withColumn("turn", turn).where(F.col("turn") <= size).orderBy("turn", order, "doc_id").limit(size)
        part = some.select("doc_id", F.lit(number).alias("view"), "label")
        taught = part if taught is None else taught.unionByName(part)
    return taught


def co_train(docs: DataFrame, known: DataFrame, labelled_size: int, taught_size: int) -> tuple[Classifier, Classifier] | None:
    """Text and metadata classifiers that taught each other with confident pseudo-labels."""
    chosen = bounded_sample(known, "doc_id", labelled_size)
    labelled = collect_views(docs.join(F.broadcast(chosen), "doc_id").withColumn("view", F.lit(0)), labelled_size)
    if not labelled:
        return None
    random = np.random.default_rng(5)
    labelled = [labelled[i] for i in random.permutation(len(labelled))]
    aside, learned = labelled[::4], [row for at, row in enumerate(labelled) if at % 4] or labelled
    rows = [[views[view] for _, _, views in learned] for view in (0, 1)]
    labels = [label for _, label, _ in learned]
    bits = (TEXT_BITS, METADATA_BITS)
    models = [fit(rows[view], labels, bits[view]) for view in (0, 1)]
    named = docs.where("doc_id IS NOT NULL")
    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast(models)

        def start(shared=shared):
            def rate(doc_id, text, source, language):
                by_text, by_metadata = shared.value
                odds = by_text.odds(text_view(text)), by_metadata.odds(metadata_view(source, language, text))
                return doc_id, source, *odds

            return rate

        columns = {"doc_id": "bigint", "source": "string", "by_text": "double", "by_metadata": "double"}
        scored = settle(map_rows(named.select("doc_id", "text", "source", "lang"), columns, start), "odds")
        # Labelled documents are left out only now, so that no text moves.
        others = scored.join(known.select("doc_id"), "doc_id", "left_anti")
        taught = settle(surest_documents(others, sum(labels) / len(labels), taught_size), "taught")
        new = collect_views(docs.join(F.broadcast(taught), "doc_id"), 2 * taught_size)
        # What one view is sure of, the other learns.
        models = [
            fit(
                rows[view] + [views[view] for by, _, views in new if by != view],
                labels + [label for by, label, _ in new if by != view],
                bits[view],
            )
            for view in (0, 1)
        ]
    for view, model in enumerate(models):
        calibrate(model, [views[view] for _, _, views in aside], [label for _, label, _ in aside])
    return models[0], models[1]


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    language_column: str = "lang",
    label_column: str = "quality",
    labelled_size: int = 4000,
    taught_size: int = 2000,
    least_score: float = 0.5,
) -> DataFrame:
    """One row per document: the chance of good quality by text, by metadata and together.

    ``labels`` holds 1 for good and 0 for bad documents.  At most
    ``labelled_size`` of them train the classifiers, and in each round at most
    ``taught_size`` more that a classifier labelled with confidence, chosen from
    all others.  All documents are scored on their whole text.  Null texts score
    as empty ones, and null sources and languages are categories of their own.
    Of repeated labels the least counts.  Without labels every score is 0.5.
    """
    spark = documents.sparkSession
    docs = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
        F.col(source_column).cast("string").alias("source"),
        F.col(language_column).cast("string").alias("lang"),
    )
    known = (
        labels.where(F.col(label_column).isin(0, 1))
        .groupBy(F.col(id_column).alias("doc_id"))
        .agg(F.min(label_column).cast("int").alias("label"))
    )
    models = spark.sparkContext.broadcast(co_train(docs, known, labelled_size, taught_size))

    def start():
        fitted = models.value

        def score(doc_id, text, source, language):
            by_text, by_metadata = (
                (fitted[0].calibrated(text_view(text)), fitted[1].calibrated(metadata_view(source, language, text)))
                if fitted
                else (0.0, 0.0)
            )
            together = chance((by_text + by_metadata) / 2)
            return doc_id, together, chance(by_text), chance(by_metadata), together >= least_score

        return score

    columns = {
        id_column: "bigint",
        "score": "double",
        "text_score": "double",
        "metadata_score": "double",
        "kept": "boolean",
    }
    return map_rows(docs.select("doc_id", "text", "source", "lang"), columns, start)
