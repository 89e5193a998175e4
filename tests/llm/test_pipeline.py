import numpy as np

import corpus_pipeline
from forecourt.llm import simhash
from forecourt.sources.tables import read_table


def test_stages_keep_clean_documents(spark, sf0001, odd):
    for tables in (sf0001, odd):
        docs = read_table(spark, tables, "documents")
        kept = [docs.count()]
        for _, stage in corpus_pipeline.STAGES:
            columns = docs.columns
            docs = stage(spark, docs, tables).checkpoint()
            kept.append(docs.count())
        assert columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]
        row = docs.first()
        assert len(np.frombuffer(row.ids, "<u4")) == row.n_tokens


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 100


def test_one_document_of_each_group_stays(spark, invented):
    texts = [t for t in invented(8) if t and len(t) > 60]
    rows = [(i, t) for i, t in enumerate(texts[:5])]
    again = [(7, texts[0]), (1, texts[1]), (1, texts[1]), (None, "no id"), (8, None), (9, "")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows + again], "doc_id long, text string, repeated string")
    groups = {}
    for r in simhash.near_duplicates(docs.where("doc_id IS NOT NULL")).collect():
        groups.setdefault(r.component_id, set()).add(r.doc_id)
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert 7 not in kept and 9 not in kept and None in kept
    assert sorted(i for i in kept if i is not None) == sorted(groups)


def test_columns_named_like_results_stay_as_they_are(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").selectExpr("*", "7 AS score", "'x' AS predicted", "'y' AS evidence", "'z' AS lang_pred")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unknown_language):
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select("score", "predicted", "evidence", "lang_pred").distinct().collect()] == [(7, "x", "y", "z")]
