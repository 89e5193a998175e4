import numpy as np
from pyspark.sql import functions as F

from forecourt.llm.nearest import Polytopes, _cosines, nearest


def _exact(ids, vectors, query, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = unit @ unit[ids.index(query)]
    return sorted(((-s, i) for i, s in zip(ids, scores) if i != query))[:k]


def test_recall_against_brute_force(table):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24)) + rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)]
    ids = list(range(3000))
    found = nearest(table([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    rows = found.collect()
    assert sorted((r.query_id, r["rank"]) for r in rows) == [(q, k) for q in range(0, 3000, 50) for k in range(1, 6)]
    exact = {(q, i): -s for q in range(0, 3000, 50) for s, i in _exact(ids, vectors, q)}
    assert sum((r.query_id, r.vec_id) in exact for r in rows) >= 0.9 * len(exact)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-6 for r in rows if (r.query_id, r.vec_id) in exact)


def test_copies_ties_and_unusable_vectors(table):
    copies = [(i, [1.0, 2.0, 0.0]) for i in range(100, 0, -1)]
    odd = [(0, [1.0, 2.0, 0.0]), (500, None), (550, [0.0, 0.0, 0.0]), (600, []), (650, [1.0, None, 0.0]), (700, [float("nan"), 1.0, 0.0]), (None, [1.0, 2.0, 0.0]), (750, [1.0])]
    rows = nearest(table(copies + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 50, 100)}
    assert len(rows) == 15
    assert found == {0: [1, 2, 3, 4, 5], 50: [0, 1, 2, 3, 4], 100: [0, 1, 2, 3, 4]}


def test_few_vectors_are_all_compared(table):
    rows = nearest(table([(0, [1.0, 0.0]), (1, [-1.0, 0.1]), (2, [0.0, -1.0])], "vec_id long, embedding array<float>"), F.col("vec_id") == 0)
    assert [(r["rank"], r.vec_id) for r in rows.orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert nearest(table([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0


def test_pairs_found_in_several_partitions_take_one_rank(spark, table):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 48)) + 2 * rng.normal(size=(20, 48))[rng.integers(0, 20, 2000)]
    settings = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = nearest(table([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 500
    assert len({(r.query_id, r.vec_id) for r in rows}) == 500
    assert len({(r.query_id, r["rank"]) for r in rows}) == 500


def test_repeated_rows_count_once(table):
    rows = [(1, [1.0, 0.0])] * 9 + [(i, [1.0, 0.0]) for i in (2, 3, 4, 5, 6)] + [(0, [1.0, 0.1])]
    found = nearest(table(rows, "vec_id long, embedding array<double>").coalesce(1), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_cosines_do_not_depend_on_the_block():
    vectors = np.random.default_rng(3).normal(size=(400, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    whole = _cosines(vectors, vectors)
    assert np.abs(whole - unit @ unit.T).max() < 1e-13
    assert all((_cosines(vectors[i : i + n], vectors[j : j + m]) == whole[i : i + n, j : j + m]).all() for i, n, j, m in [(0, 1, 5, 1), (7, 3, 90, 77), (200, 190, 11, 5)])


def test_larger_tables_are_searched_in_smaller_part():
    rng = np.random.default_rng(6)
    shares = []
    for n in (4_000, 16_000, 64_000):
        vectors = rng.normal(size=(n, 64)) + rng.normal(size=(n // 20, 64))[rng.integers(0, n // 20, n)]
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        hashes = Polytopes.suited(n, 8, 0)
        compared, found = 0, np.zeros((50, n), dtype=bool)
        for stored, probed in zip(hashes.buckets(unit, 1), hashes.buckets(unit[:50], hashes.probes)):
            hit = np.stack([np.isin(stored[:, 0], p) for p in probed])
            compared += hit.sum()
            found |= hit
        cosines = unit[:50] @ unit.T
        cosines[np.arange(50), np.arange(50)] = -1
        nearest_five = np.argsort(-cosines, axis=1)[:, :5]
        assert np.take_along_axis(found, nearest_five, 1).mean() >= 0.9
        shares.append(compared / 50 / n)
    assert shares[2] < shares[1] < shares[0] and shares[2] < 0.3
