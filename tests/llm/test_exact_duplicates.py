import hashlib
import re

from forecourt.llm.exact_duplicates import exact_duplicates, repeated_fingerprints


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    return {
        (i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(body.encode()).hexdigest())
        for body, g in groups.items()
        for _, i in g
    }


def test_groups_match_comparing_all_texts(table, invented):
    texts = invented(60)
    texts += [f" {t} " for t in texts[:20] if t] + ["same text"] * 500 + ["s amete xt\n", "Same text", "s ametext", "x" * 300_000] * 2
    rows = list(enumerate(texts))
    found = exact_duplicates(table(rows, "doc_id long, text string").repartition(7)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_filters_of_many_partitions_count_as_one(spark):
    marks = spark.range(0, 3000, 1, 9).selectExpr("xxhash64(id % 2900) AS fingerprint")
    again = {r.fingerprint for r in spark.range(100).selectExpr("xxhash64(id) AS fingerprint").collect()}
    assert {r.fingerprint for r in repeated_fingerprints(marks).collect()} == again


def test_repeated_rows_null_ids_and_empty_table(table):
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, None), (3, "")]
    found = sorted(exact_duplicates(table(rows, "doc_id long, text string")).drop("text_sha256").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (3, None, 2, False), (None, None, 2, True)]
    assert exact_duplicates(table([], "doc_id long, text string")).count() == 0
