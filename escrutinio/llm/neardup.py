"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Documents with equal shingle sets are one class and only its first document
goes on.  Classes that agree on a band of their MinHash signature are
candidates.  Their signatures are compared batch by batch, and a pair is
dropped as soon as the posterior probability that it reaches the threshold
falls below the chosen miss probability.  What survives is gathered in small
groups whose links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_partitions, map_rows
from escrutinio.llm.stages import connected_components, likely_members, split_groups
from escrutinio.sinks import settle

BANDS = 24
ROWS = 5
BATCH = 24
MISS_PROBABILITY = 1e-6
# Members of a candidate group that one task compares.
SIGNATURE_GROUP = 20_000
TEXT_GROUP = 4_000

_FACTORS = np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(data: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; fewer words are one shingle."""
    words = (data or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    total = np.full(len(words) - size + 1, size, np.uint64)
    for shift in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[shift : len(words) - size + 1 + shift]
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xD6E8FEB86659FD93))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        np.minimum(least, (values[at : at + 2048, None] * _FACTORS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of the signature."""
    bands = least.reshape(BANDS, ROWS).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in bands.T:
        total = (total ^ column) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total.view(np.int64)


@lru_cache(maxsize=8)
def least_matches(threshold: float, miss: float) -> list[int]:
    """After each batch, the matches below which a pair is dropped.

    One byte of each hash is compared, so unequal sets also agree once in 256.
    The posterior of the similarity starts from a flat prior.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    agree = similarity + (1 - similarity) / 256
    bounds = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(n + 1):
            log = matches * np.log(agree) + (n - matches) * np.log1p(-agree)
            weight = np.exp(log - log.max())
            if weight[similarity >= threshold].sum() >= miss * weight.sum():
                bounds.append(matches)
                break
    return bounds


def survivors(one: np.ndarray, others: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Rows of ``others`` that may still be similar to ``one`` after all batches."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for batch, bound in enumerate(bounds):
        span = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (others[alive, span] == one[span]).sum(axis=1)
        good = matches >= bound
        alive, matches = alive[good], matches[good]
    return alive


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect every group of similar items, each found by a search from its first item.

    ``similar(i, rest)`` returns the positions in ``rest`` of the items similar to
    ``i``.  Every item is compared with all that no group has reached yet, so no
    link between groups is missed, while a group close to its first item costs
    one comparison per member.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            found = similar(queue.pop(), rest)
            members = rest[found]
            queue.extend(members)
            yield from ((first, member) for member in members)
            rest = np.delete(rest, found)


def _groups(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows ``(key, part, ...)`` that follow each other with equal key and part."""
    for _, group in groupby(rows, key=lambda row: row[:2]):
        yield list(group)


def _link_groups(members: DataFrame, link: Callable[[list[tuple]], Iterable[tuple[int, int]]]) -> DataFrame:
    """Apply ``link`` to each group of rows ``(key, part, node, value)``; gives links ``(a, b)`` of nodes."""

    def start():
        def run(rows):
            for group in _groups(rows):
                for a, b in link(group):
                    yield group[a][2], group[b][2]

        return run

    dealt = members.repartition("key", "part").sortWithinPartitions("key", "part")
    return map_partitions(dealt.select("key", "part", "node", "value"), {"a": "bigint", "b": "bigint"}, start)


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per document: its shingle count, its component and whether it is kept.

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``threshold``.  ``component_id`` is the smallest id reachable over
    links; the document that bears it is kept.  Null, empty and blank texts have
    no shingles and link with nothing.  A row with a null id is always kept.
    Rows that share an id count as one document whose texts are linked.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))

    def sketch():
        def run(doc_id, text):
            shingles = shingle_set(text, shingle_words)
            if not len(shingles):
                return doc_id, 0, None, None, None
            least = signature(shingles)
            return (
                doc_id,
                len(shingles),
                xxhash.xxh3_128_digest(shingles.tobytes()),
                band_keys(least),
                least.astype(np.uint8).tobytes(),
            )

        return run

    kinds = {
        "doc_id": "bigint",
        "n_shingles": "bigint",
        "class": "binary",
        "bands": "array<bigint>",
        "signature": "binary",
    }
    sketches = settle(map_rows(docs, kinds, sketch), "sketches")
    classes = settle(
        sketches.where("class IS NOT NULL AND doc_id IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("node")),
        "classes",
    )
    firsts = sketches.join(classes, (sketches["class"] == classes["class"]) & (F.col("doc_id") == F.col("node")))

    # Narrow rows find the shared bands; only their members' signatures move.
    bands = firsts.select("node", F.explode("bands").alias("key"))
    shared = split_groups(bands, "key", "node", SIGNATURE_GROUP)
    values = firsts.select("node", F.col("signature").alias("value"))

    def maybe_similar(group):
        signatures = np.frombuffer(b"".join(row[3] for row in group), np.uint8).reshape(len(group), -1)
        bounds = least_matches(threshold, miss)
        return spanning_links(len(group), lambda i, rest: survivors(signatures[i], signatures[rest], bounds))

    maybe = _link_groups(shared.join(values, "node"), maybe_similar)
    groups = connected_components(maybe.distinct())

    def surely_similar(group):
        sets = [shingle_set(row[3], shingle_words) for row in group]
        sizes = np.array([len(s) for s in sets])
        shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        marked = np.zeros(len(shingles), bool)
        numbers = [flat[end - size : end] for end, size in zip(ends, sizes)]

        def similar(i, rest):
            near = np.flatnonzero(np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i]))
            if not len(near):
                return near
            marked[numbers[i]] = True
            others = [numbers[j] for j in rest[near]]
            starts = np.concatenate([[0], np.cumsum(sizes[rest[near]])[:-1]])
            common = np.add.reduceat(marked[np.concatenate(others)], starts, dtype=np.int64)
            marked[numbers[i]] = False
            # In whole percent, so that no rounding moves the threshold.
            union = sizes[i] + sizes[rest[near]] - common
            return near[100 * common >= round(100 * threshold) * union]

        return spanning_links(len(group), similar)

    texts = docs.where("text IS NOT NULL").withColumnsRenamed({"doc_id": "node", "text": "value"})
    members = split_groups(groups.withColumnRenamed("component", "key"), "key", "node", TEXT_GROUP)
    texts = likely_members(texts, "node", groups.select("node"))
    components = connected_components(_link_groups(texts.join(members, "node"), surely_similar))

    named = (
        classes.join(components, "node", "left")
        .select("class", F.coalesce("component", "node").alias("component"))
        .withColumnRenamed("class", "of")
    )
    rows = sketches.select("doc_id", "n_shingles", "class").join(named, F.col("class") == F.col("of"), "left")
    component = F.coalesce("component", "doc_id")
    return rows.select(
        F.col("doc_id").alias(id_column),
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
