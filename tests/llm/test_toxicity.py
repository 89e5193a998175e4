import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.toxicity import Examples, fit, score
from forecourt.sources.tables import read_table


def test_blocks_find_the_same_nearest_as_brute_force():
    rng = np.random.default_rng(4)
    vectors = np.where(rng.random((900, 30)) < 0.1, rng.random((900, 30)) + 0.1, 0)
    vectors = np.unique(vectors[vectors.any(axis=1)], axis=0)
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None], 6).astype(np.float32)
    packed = [(np.flatnonzero(v).astype(np.int32).tobytes(), v[v > 0].tobytes()) for v in vectors]
    count = rng.integers(1, 4, len(vectors))
    index = Examples(packed, count, count * 0, np.arange(len(vectors)), 30)
    for v in vectors[::7]:
        cosine = np.round(vectors.astype(np.float64) @ v, 5)
        order = np.lexsort((np.arange(len(vectors)), -cosine))
        least = cosine[order[np.searchsorted(np.cumsum(count[order]), 10)]]
        found, near = index.nearest(np.flatnonzero(v), v[v > 0].astype(np.float64), 10)
        assert index.ids[found].tolist() == [i for i in order if cosine[i] >= least]
        assert near.tolist() == sorted(near, reverse=True)


@pytest.fixture(scope="module")
def documents(table):
    # Made-up insults mark the toxic rows.
    texts = [f"plain words {i} here" + (" zounds knave again" if i % 3 == 0 else "") for i in range(90)]
    return table([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_learns_terms_and_gives_evidence(table, documents):
    labels = table([(i, int(i % 3 == 0)) for i in range(60)] + [(3, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    odd = table([(900, None, 1), (901, "", 1), (902, "Knave! " * 100_000, 1), (903, "zounds", 1)], "doc_id long, text string, score int")
    scorer = fit(documents, labels, F.lit(True))
    rows = {r.doc_id: r for r in score(documents, scorer).collect()}
    assert all(r.predicted == int(i % 3 == 0) and 0 <= r.score <= 1 for i, r in rows.items())
    assert all(e % 3 == 0 for e in rows[63].evidence) and rows[63].evidence
    assert [r.predicted for r in score(odd, scorer).orderBy("doc_id").collect()] == [0, 0, 1, 1]


def test_without_labels_of_both_kinds(table, documents):
    for rows in ([], [(1, 0), (2, 0)], [(1, None)]):
        found = score(documents, fit(documents, table(rows, "doc_id long, toxic int"), F.lit(True)))
        assert found.where("predicted = 0").count() == 90
    assert score(documents.limit(0), fit(documents.limit(0), table([(1, 1)], "doc_id long, toxic int"), F.lit(True))).count() == 0


def test_held_out_accuracy(spark, tmp_path, sf001):
    tables = sf001.replace("sf0.01", "sf0.1")
    documents, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    every = score(documents, fit(documents, labels, ~held_out)).join(labels, "doc_id").withColumn("held_out", held_out).drop("text").checkpoint()
    # Toxic examples are known again, those without a telling word too.
    missed = every.where("NOT held_out AND toxic = 1 AND predicted = 0").count()
    assert missed <= 0.03 * every.where("NOT held_out AND toxic = 1").count()
    found = every.where("held_out")
    # Calibrated: among held-out texts with similar scores, as many are toxic as the scores say.
    for r in found.groupBy(F.floor(F.col("score") * 2).alias("half")).agg(F.avg("score").alias("said"), F.avg("toxic").alias("true")).collect():
        assert abs(r.said - r.true) < 0.1
    right = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.85
