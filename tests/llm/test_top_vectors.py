"""The sorted lists of the vector search against all scores."""

import numpy as np

from contactlake.llm.top_vectors import STRETCH, SortedLists, nearest_vectors


def check(vectors, ids, queries, k=20):
    """Compares the best of every query (id, vector) with sorted whole scores; returns the share of entries read."""
    lists = SortedLists(vectors.astype(float), ids)
    for own, query in queries:
        scores = vectors.astype(object) @ query.astype(object)
        want = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != own)[:k]
        near, found = lists.best(query.astype(float), own, k)
        assert [(-int(s), int(i)) for s, i in zip(found, near)] == want
    return lists.entries_read / (vectors.size * len(queries))


def test_large_queries_over_small_vectors_are_exact():
    rng = np.random.default_rng(1)
    vectors, ids = rng.integers(-3, 4, (STRETCH + 500, 16)), rng.permutation(STRETCH + 500)
    check(vectors, ids, [(-1, rng.integers(-(10**7), 10**7, 16)) for _ in range(10)])


def test_ties_repeats_and_null_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-1, 2, (60, 4)), 5, axis=0)
    ids = np.arange(300) // 2  # made up: every id twice
    check(vectors, ids, [(i, vectors[i]) for i in range(0, 150, 7)] + [(3, np.zeros(4, int))])
    check(vectors[:7], ids[:7], [(0, vectors[0]), (99, vectors[3])])


def test_reading_stops_when_no_other_vector_can_qualify():
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 8, (3 * STRETCH, 64)).round().astype(int)
    vectors[STRETCH:] //= 8
    ids = np.arange(len(vectors))
    assert check(vectors, ids, [(i, vectors[i]) for i in range(5)]) < 0.3


def test_repeated_queries_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.5, 0.25])], schema)
    asked = spark.createDataFrame([(9, [1.0, 0.0]), (9, [0.0, 1.0])], schema)
    assert [tuple(r) for r in nearest_vectors(rows, asked, k=1).collect()] == [(9, 1, 2, 4096)]
    assert nearest_vectors(rows.limit(0), asked).count() == nearest_vectors(rows, asked.limit(0)).count() == 0
