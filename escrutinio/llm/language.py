"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its byte 2-, 3- and 4-grams, hashed
into a fixed table, followed by a linear softmax.  Embeddings and weights are
trained by stochastic gradient descent in numpy on a bounded sample.  Since the
mean is linear, scoring folds both matrices into one table of log-odds per
n-gram.  A temperature and a rejection threshold are fitted on texts that
training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_rows
from escrutinio.llm.sampling import bounded_sample

BUCKET_BITS = 15
DIMENSIONS = 16
GRAMS = (2, 3, 4)
BLOCK = 1 << 18

# Letters in lower case; everything else that is ASCII parts words.
_LETTER_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


@dataclass
class LanguageModel:
    """Folded table of log-odds, bias, temperature and rejection threshold."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, data: bytes) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(data), BLOCK):
            for buckets in subwords(data[at : at + BLOCK + max(GRAMS) - 1], BLOCK):
                total += self.table[buckets].sum(axis=0, dtype=np.float64)
                n += len(buckets)
        return total / max(n, 1) + self.bias

    def predict(self, data: bytes) -> tuple[str, float]:
        odds = softmax(self.logits(data) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def subwords(data: bytes, starts: int = BLOCK) -> list[np.ndarray]:
    """Buckets of the byte n-grams that begin in the first ``starts`` bytes, one array per n."""
    letters = np.frombuffer(data.translate(_LETTER_BYTES), np.uint8).astype(np.uint32)
    found, packed = [], letters
    for n in range(2, max(GRAMS) + 1):
        packed = (packed[:-1] << np.uint32(8)) | letters[n - 1 :]
        if n in GRAMS:
            mixed = (packed[:starts] + np.uint32(n)) * np.uint32(0x9E3779B1)
            found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS))
        if not len(packed):
            break
    return found


def train(texts: list[bytes], labels: list[str], epochs: int = 6, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on random stretches of the texts, then calibrate."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weight = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    target = np.array([languages.index(label) for label in labels])
    held = np.arange(len(texts)) % 5 == 4
    steps, done = epochs * int((~held).sum()), 0
    for _ in range(epochs):
        for i in random.permutation(np.flatnonzero(~held)):
            size = int(random.integers(40, 800))
            at = int(random.integers(0, max(1, len(texts[i]) - size)))
            grams = subwords(texts[i][at : at + size])
            if not grams or not sum(map(len, grams)):
                continue
            buckets, counts = np.unique(np.concatenate(grams), return_counts=True)
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embed[buckets]
            error = softmax(mean @ weight + bias).astype(np.float32)
            error[target[i]] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = weight @ error
            weight -= step * 0.25 * np.outer(mean, error)
            bias -= step * 0.01 * error
            embed[buckets] -= step * np.outer(share, back) * np.float32(8)
            done += 1
    model = LanguageModel(languages, embed @ weight, bias.astype(np.float64))
    if held.any():
        calibrate(model, [texts[i] for i in np.flatnonzero(held)], target[held])
    return model


def calibrate(model: LanguageModel, texts: list[bytes], target: np.ndarray, precision: float = 0.99) -> None:
    """Temperature with the least log loss; then the least score from which ``precision`` holds."""
    logits = np.array([model.logits(text) for text in texts])
    rows = np.arange(len(texts))
    loss = lambda t: -np.log(softmax(logits / t)[rows, target] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.02, 20, 60), key=loss))
    odds = softmax(logits / model.temperature)
    score, right = odds.max(axis=1), odds.argmax(axis=1) == target
    order = np.argsort(-score)
    good = np.cumsum(right[order]) / (rows + 1) >= precision
    model.threshold = float(score[order][good].min()) if good.any() else 1.0


def identify_languages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    sample_size: int = 4000,
) -> DataFrame:
    """Predicted language of every document, with its calibrated probability.

    Documents whose CRC-32 of the id, modulo 3, is 1 are held out: training
    never sees them.  Of the others, at most ``sample_size`` with a text and a
    language train the model.  A text that is null or has no letter is ``und``
    with score 0, as is every text when nothing could be learned.  ``accepted``
    is false where the score is below the calibrated threshold.
    """
    spark = documents.sparkSession
    held_out = F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(3)) == 1
    docs = documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_column).alias("text"),
        F.col(language_column).alias("lang"),
    )
    learnable = docs.where(~F.col("held_out") & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = sorted(
        (row.doc_id, row.lang, row.text.encode())
        for row in bounded_sample(learnable, "doc_id", sample_size).select("doc_id", "lang", "text").collect()
    )
    model = spark.sparkContext.broadcast(train([x[2] for x in sample], [x[1] for x in sample]) if sample else None)

    def start():
        fitted = model.value

        def identify(doc_id, is_held_out, text):
            if fitted is None or not text or not any(map(str.isalpha, text)):
                return doc_id, is_held_out, "und", 0.0, False
            language, score = fitted.predict(text.encode())
            return doc_id, is_held_out, language, score, score >= fitted.threshold

        return identify

    columns = {
        id_column: "bigint",
        "held_out": "boolean",
        "lang_pred": "string",
        "score": "double",
        "accepted": "boolean",
    }
    return map_rows(docs.select("doc_id", "held_out", "text"), columns, start)
