"""Nearest neighbours against a comparison with every vector."""

import numpy as np

from escrutinio.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, rank int, score string"


def nearest(vectors, query_id, k=5):
    """(vec_id, score) of the k largest cosines in double precision."""
    length = lambda v: np.sqrt((v * v).sum())
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    own = vectors[query_id]
    scores = [(-round(float((own * v).sum() / (length(own) * length(v))), 12), i) for i, v in vectors.items() if i != query_id]
    return [(i, -score) for score, i in sorted(scores)[:k]]


def search(spark, rows, query_ids, k=5):
    frame = spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA).repartition(4)
    found = {}
    for row in neighbours.nearest_neighbours(frame, frame.where(frame.vec_id.isin(query_ids)), k).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, round(row.score, 12))
    return {query: [ranks[at] for at in range(1, len(ranks) + 1)] for query, ranks in found.items()}


def test_rounds_find_nearly_all_neighbours(spark, monkeypatch):
    # Blocks this small leave most neighbours to the rounds and the search.
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    random = np.random.default_rng(5)
    vectors = {i: random.normal(size=24).tolist() for i in range(3000)}
    queries = list(range(0, 3000, 50))
    found = search(spark, vectors.items(), queries)
    hits = [len(set(found[q]) & set(nearest(vectors, q))) for q in queries]
    assert sum(hits) >= 0.95 * 5 * len(queries)


def test_copies_and_odd_vectors(spark):
    random = np.random.default_rng(6)
    vectors = {i: random.normal(size=8).tolist() for i in range(40)}
    vectors |= {i: vectors[3] for i in range(100, 130)}  # many copies: the smallest ids are the nearest
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 8, [1.0] * 7 + [None], [nan] + [1.0] * 7, [inf] + [1.0] * 7, [1.0, 2.0]]
    rows = [*vectors.items(), *((200 + at, v) for at, v in enumerate(odd)), (3, vectors[3])]
    asked = [0, 3, 7, 129, *range(200, 207)]
    found = search(spark, rows, asked)
    assert found == {query: nearest(vectors, query) for query in (0, 3, 7, 129)}
    assert [i for i, _ in found[129]] == [3, 100, 101, 102, 103]


def test_fewer_rows_than_wanted(spark):
    two = [(1, [1.0, 0.0]), (2, [1.0, 1.0])]
    assert search(spark, two, [1, 2]) == {1: [(2, round(0.5**0.5, 12))], 2: [(1, round(0.5**0.5, 12))]}
    assert search(spark, two[:1], [1]) == {}
    assert search(spark, [], [1]) == {}
