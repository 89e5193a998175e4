"""Score texts for toxicity by their nearest labelled examples.

Terms are the words whose share of toxic examples is far from the average.
Texts are compared by the cosine of their TF-IDF weights on these terms. The
examples lie in an inverted index cut into blocks, with the largest weight of
each term in each block: the sum of those bounds every cosine in the block, so
blocks that can't hold a nearer example are skipped and the result stays
exact. The nearest examples vote, nearer ones with more weight; their ids are
the evidence. Texts without a term are compared with such examples by all of
their words, and take the label of one that has the same.

Examples come from a bounded sample of the labels; document frequencies are
counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.config import checkpoint_dir
from forecourt.llm.text import ALPHANUMERIC, pieces, words
from forecourt.sources.tables import read_table

_BLOCK = 64


@dataclass
class Terms:
    """The words texts are compared by, as sorted hashes with their inverse document frequency."""

    hashes: np.ndarray
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, how often) for all terms in each whole text, in order."""
        found = words(texts, ALPHANUMERIC)
        if not len(self.hashes):
            return (np.zeros(0, np.int64),) * 3
        at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == found.hashes
        keys, times = np.unique(found.owner[known] * len(self.hashes) + at[known], return_counts=True)
        return keys // len(self.hashes), keys % len(self.hashes), times

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, bytes, bytes]]:
        """Each text that has terms: its place, terms and unit weights."""
        text, term, times = self.counts(texts)
        weight = (1 + np.log(times)) * self.idf[term]
        cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1], True]) if len(text) else []
        for a, b in zip(cuts, cuts[1:]):
            unit = weight[a:b] / np.linalg.norm(weight[a:b])
            yield int(text[a]), term[a:b].astype(np.int32).tobytes(), np.round(unit, 6).astype(np.float32).tobytes()


class Examples:
    """Labelled vectors in a block-max inverted index. Equal vectors are one example with a count."""

    def __init__(self, vectors: list[tuple[bytes, bytes]], total: np.ndarray, toxic: np.ndarray, ids: np.ndarray, terms: int):
        # Examples with the same heaviest term are neighbours, so that few blocks hold a query's terms.
        heavy = [np.frombuffer(t, np.int32)[np.frombuffer(w, np.float32).argmax()] for t, w in vectors]
        order = np.argsort(np.array(heavy, dtype=np.int64), kind="stable")
        self.total, self.toxic, self.ids = total[order], toxic[order], ids[order]
        example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) // 4 for i in order])
        term = np.frombuffer(b"".join(vectors[i][0] for i in order), np.int32)
        weight = np.frombuffer(b"".join(vectors[i][1] for i in order), np.float32).astype(np.float64)
        blocks = -(-len(order) // _BLOCK)
        self.bounds = np.zeros((terms, blocks))
        np.maximum.at(self.bounds, (term, example // _BLOCK), weight)
        by_term = np.lexsort((example, term))
        self.example, self.weight = example[by_term], weight[by_term]
        #: Where the postings of each term begin in each block.
        self.starts = np.searchsorted(term[by_term] * blocks + self.example // _BLOCK, np.arange(terms * blocks + 1)).astype(np.int64)

    def _cosines(self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact cosines of the examples in ``blocks`` that share a term."""
        cells = (terms[:, None].astype(np.int64) * self.bounds.shape[1] + blocks).ravel()
        sizes = self.starts[cells + 1] - self.starts[cells]
        at = np.repeat(self.starts[cells] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        examples, inverse = np.unique(self.example[at], return_inverse=True)
        return examples, np.bincount(inverse, self.weight[at] * np.repeat(np.repeat(weights, len(blocks)), sizes), len(examples))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, ``k`` by count at least, with all that tie with the last."""
        bound = weights @ self.bounds[terms]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        found, near, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while done < len(order):
            more, cosine = self._cosines(order[done : done + step], terms, weights)
            done, step = done + step, step * 2
            found, near = np.r_[found, more], np.r_[near, np.round(cosine, 5)]
            by = np.lexsort((self.ids[found], -near))
            found, near = found[by], near[by]
            last = np.searchsorted(np.cumsum(self.total[found]), k)
            if last < len(found):
                keep = near >= near[last]
                found, near = found[keep], near[keep]
                if done < len(order) and bound[order[done]] < near[-1] - 1e-4:
                    break
        return found, near


def _all_words(texts: pa.Array) -> list[bytes]:
    """A digest of each text's words, however they are ordered; b"" without any."""
    found = words(texts, ALPHANUMERIC)
    total = np.r_[np.uint64(0), np.cumsum(found.hashes, dtype=np.uint64)]
    sums = total[found.bounds[1:]] - total[found.bounds[:-1]]
    return [s.tobytes() + n.tobytes() if n else b"" for s, n in zip(sums, found.counts)]


@dataclass
class Scorer:
    terms: Terms
    examples: Examples | None
    #: Examples without a term, by their words: score and id.
    same: dict[bytes, tuple[float, int]]
    #: Toxic share of the examples that have no term.
    without: float
    neighbours: int

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Each whole text's score, and the ids of its nearest examples."""
        scores, evidence = np.full(len(texts), self.without), [[] for _ in range(len(texts))]
        known: dict[tuple[bytes, bytes], tuple[float, list[int]]] = {}
        for i, *vector in self.terms.vectors(texts) if self.examples else ():
            key = (vector[0], vector[1])
            if key not in known:
                found, near = self.examples.nearest(np.frombuffer(vector[0], np.int32), np.frombuffer(vector[1], np.float32).astype(np.float64), self.neighbours)
                votes = self.examples.total[found] / (1.05 - near)
                toxic = (self.examples.toxic[found] / self.examples.total[found] * votes).sum()
                known[key] = float((toxic + self.without) / (votes.sum() + 1)), self.examples.ids[found[:5]].tolist()
            scores[i], evidence[i] = known[key]
        rest = [i for i, e in enumerate(evidence) if not e] if self.same else []
        for i, digest in zip(rest, _all_words(texts.take(pa.array(rest, pa.int64()))) if rest else ()):
            if digest in self.same:
                scores[i], own = self.same[digest]
                evidence[i] = [own]
        return scores, evidence


def _terms(examples: DataFrame, most: int) -> np.ndarray:
    """Hashes of the words that tell toxic examples from others, ``most`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 16 << 20):
            found = words(batch.column("text"), ALPHANUMERIC)
            order = np.lexsort((found.owner, found.hashes))
            owner, hashes = found.owner[order], found.hashes[order]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])] if len(owner) else np.zeros(0, bool)
            toxic = batch.column("toxic").to_numpy()[owner[new]]
            unique, at, count = np.unique(hashes[new], return_index=True, return_counts=True)
            toxic = np.add.reduceat(toxic, at) if len(at) else toxic
            yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(count), pa.array(toxic.astype(np.int64))], ["hash", "n", "toxic"])

    total, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == total:
        return np.zeros(0, np.uint64)
    usual = toxic / total
    share = F.col("toxic") / F.col("n")
    # How unlikely so uneven a share is by chance, as the exponent of its bound.
    apart = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    surprise = F.col("n") * (apart(share, F.lit(usual)) + apart(1 - share, F.lit(1 - usual)))
    found = (
        examples.select("text", "toxic").mapInArrow(run, "hash long, n long, toxic long")
        .groupBy("hash").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where((F.col("n") >= 3) & (surprise >= 8)).orderBy(F.desc(surprise), "hash").limit(most)
    )
    return np.sort(np.array([r["hash"] for r in found.select("hash").collect()], dtype=np.int64).view(np.uint64))


def _idf(documents: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term over all documents."""
    terms = Terms(hashes, np.ones(len(hashes)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df, rows = np.zeros(len(hashes) + 1, np.int64), 0
        for batch in pieces(batches, "text"):
            df[:-1] += np.bincount(terms.counts(batch.column("text"))[1], minlength=len(hashes))
            df[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(df))), pa.array(df)], ["term", "df"])

    df = np.zeros(len(hashes) + 1)
    for r in documents.select(F.col("text").cast("string")).mapInArrow(run, "term long, df long").groupBy("term").sum("df").collect():
        df[r[0]] = r[1]
    return np.log((1 + df[-1]) / (1 + df[:-1])) + 1


def fit(documents: DataFrame, labels: DataFrame, learn: Column, sample: int = 20_000, terms: int = 1000, neighbours: int = 15) -> Scorer:
    """Learn from the documents of the labels where ``learn`` holds, about ``sample`` of them.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a document labelled
    twice is toxic if either says so. Null labels and texts are left out.
    Without labels of both kinds, every score is the share of toxic ones.
    """
    checkpoint_dir(documents.sparkSession)
    known = labels.where(learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    count = known.count()
    share = min(1.0, sample / max(1, count))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    examples = (
        documents.select("doc_id", F.col("text").cast("string"))
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")  # bounded by ``sample``
        .checkpoint()
    )
    hashes = _terms(examples, terms)
    vocabulary = Terms(hashes, _idf(documents, hashes) if len(hashes) else np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            vectors = {i: v for i, *v in vocabulary.vectors(batch.column("text"))}
            digests = _all_words(batch.column("text"))
            columns = [[vectors.get(i, (b"", digests[i]))[c] for i in range(batch.num_rows)] for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.binary()) for c in columns), batch.column("toxic"), batch.column("doc_id")], ["terms", "weights", "toxic", "doc_id"])

    equal = (
        examples.select("text", "toxic", F.col("doc_id").cast("long"))
        .mapInArrow(run, "terms binary, weights binary, toxic long, doc_id long")
        .groupBy("terms", "weights").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
        .orderBy("doc_id").toPandas()
    )
    none = equal[equal["terms"].map(len) == 0]
    some = equal[equal["terms"].map(len) > 0]
    without = float((none["toxic"].sum() + 0.5) / (none["n"].sum() + 2)) if len(equal) else 0.0
    index = Examples(list(zip(some["terms"], some["weights"])), *(some[c].to_numpy() for c in ("n", "toxic", "doc_id")), len(hashes)) if len(some) else None
    same = {r.weights: (float((r.toxic * 20 + without) / (r.n * 20 + 1)), int(r.doc_id)) for r in none.itertuples() if r.weights}
    return Scorer(vocabulary, index, same, without, neighbours)


def score(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``documents`` with ``score``, ``predicted`` (1 from a score of 0.5) and ``evidence`` (nearest examples' ids).

    Columns of these names are replaced. Texts without any term whose words no
    example has, empty and null ones among them, get the toxic share of such examples.
    """
    documents = documents.drop("score", "predicted", "evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            scores, evidence = scorer.score(batch.column("text"))
            more = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(evidence, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "score", "predicted", "evidence"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{columns}, score double, predicted int, evidence array<long>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = fit(documents, read_table(spark, tables_dir, "labels"), ~held_out)
    return score(documents.select("doc_id", "text", held_out.alias("held_out")), scorer).drop("text")
