"""Prepare the documents table for training: filter, deduplicate, decontaminate, tokenise.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept; its result is written and read again before the next. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import new_run_dir
from forecourt.llm import bpe, decontamination, language, simhash, toxicity
from forecourt.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``text`` renamed, so that none has the name of a result."""
    return docs.toDF(*[c if c == "text" else f"{c} of the document" for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that aren't more likely toxic than not."""
    scorer = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    own = _apart(docs)
    return toxicity.score(own, scorer).where(F.col("predicted") == 0).select(own.columns).toDF(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that have a language: those without a letter go."""
    own = _apart(docs)
    found = language.identify(own, language.fit(docs, F.lit(True)))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and one of equal rows.

    Documents without a ``doc_id`` can't be told apart and stay.
    """
    groups = simhash.near_duplicates(docs)
    first = (
        groups.where(F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id")))
        .groupBy(F.col("doc_id").alias("first_id"))
        .agg((F.count("*") > 1).alias("repeated"))
    )
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]))
    # Only rows whose id comes again are compared in full.
    once = kept.where(~first["repeated"]).select(docs["*"])
    return once.unionByName(kept.where(first["repeated"]).select(docs["*"]).distinct())


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark, and those without a ``doc_id``."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(hits.where(F.col("n_hit") > 0), "doc_id", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left: ``(doc_id, n_tokens, ids)``."""
    return bpe.encode(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result stays in the run's folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
