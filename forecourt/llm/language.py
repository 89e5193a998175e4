"""Identify the language of whole texts: the family first, then the language within it.

Texts become hashed three-byte sequences of letters. Linear support vector
machines separate every two families, and every two languages of one family;
the side that most of them choose wins. They are fitted on a bounded sample
of labelled rows, about ``sample`` for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text import pieces, utf8
from forecourt.sources.tables import read_table

#: Languages by family (ISO 639-1); a language that isn't here is a family of its own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en is lb nb nl nn no sv yi",
    "indic": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
UNKNOWN = "und"
_BINS = 4096
#: Lower-case letters and bytes beyond ASCII keep their value, all else is 0.
_LETTERS = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 0 for b in range(256)], dtype=np.uint32)


def features(texts: pa.Array) -> np.ndarray:
    """A unit vector for each whole text; zero without a letter."""
    data, offsets = utf8(texts)
    out = np.zeros((len(offsets) - 1, _BINS), dtype=np.float32)
    letters = _LETTERS[data]
    if len(letters) > 2:
        key = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
        bins = (key * np.uint32(2654435761)) >> np.uint32(20)
        for i, (a, b) in enumerate(zip(offsets, offsets[1:] - 2)):
            if b > a:
                out[i] = np.bincount(bins[a:b], minlength=_BINS)
    out[:, 0] = 0  # where nothing but gaps falls
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1), 1e-9)[:, None]


def _separator(x: np.ndarray, side: np.ndarray, rounds: int = 12, cost: float = 4.0) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent; the last one is the bias."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    scale, weights, alpha = (x * x).sum(axis=1), np.zeros(x.shape[1], np.float32), np.zeros(len(x))
    limit = cost * len(x) / (2 * np.where(side > 0, (side > 0).sum(), (side < 0).sum()))
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(x)):
            new = min(max(alpha[i] + (1 - side[i] * (weights @ x[i])) / scale[i], 0.0), limit[i])
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * side[i]) * x[i]
                alpha[i] = new
    return weights


@dataclass
class Pairwise:
    """One machine for every two classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Pairwise:
        classes = sorted(set(labels))
        weights = [np.zeros((0, x.shape[1] + 1), np.float32)]
        for a, b in combinations(classes, 2):
            of = (labels == a) | (labels == b)
            weights.append(_separator(x[of], np.where(labels[of] == a, 1.0, -1.0))[None])
        return cls(classes, np.concatenate(weights))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's class and how sure the machines are of it, from 0 to 1."""
        sure = 1 / (1 + np.exp(-4 * (x @ self.weights[:, :-1].T + self.weights[:, -1])))
        votes = np.full((len(x), len(self.classes)), 1e-6)
        for (a, b), p in zip(combinations(range(len(self.classes)), 2), sure.T):
            votes[:, a] += p
            votes[:, b] += 1 - p
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(x)), best] / max(1, len(self.classes) - 1)


@dataclass
class Languages:
    """Family machines over language machines; without classes, every language is unknown."""

    family: Pairwise
    within: dict[str, Pairwise]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Languages:
        families = np.array([_FAMILY.get(label, label) for label in labels], dtype=object)
        return cls(Pairwise.fit(x, families), {f: Pairwise.fit(x[families == f], labels[families == f]) for f in set(families)})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        languages, score = np.full(len(x), UNKNOWN, dtype=object), np.zeros(len(x))
        if self.family.classes and len(x):
            family, sure = self.family.predict(x)
            for i, name in enumerate(self.family.classes):
                of = np.flatnonzero(family == i)
                best, within = self.within[name].predict(x[of])
                languages[of] = np.array(self.within[name].classes, dtype=object)[best]
                score[of] = np.minimum(1.0, sure[of]) * np.minimum(1.0, within) if len(self.family.classes) > 1 else np.minimum(1.0, within)
        return languages, score


def fit(documents: DataFrame, learn: Column, sample: int = 500) -> Languages:
    """Learn from rows where ``learn`` holds and ``lang`` is known, about ``sample`` for each language."""
    rows = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("lang").cast("string"), F.col("text").cast("string"), "doc_id")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Languages(Pairwise([], np.zeros((0, _BINS + 1))), {})
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, sample / n))])
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.get(F.map_values(F.map_filter(share, lambda k, _: k == F.col("lang"))), F.lit(0)) * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                packed = [row.tobytes() for row in features(part.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(packed, pa.binary())], ["lang", "x"])

    found = chosen.select("lang", "text").mapInArrow(run, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    x = np.frombuffer(b"".join(found["x"]), dtype=np.float16).reshape(-1, _BINS).astype(np.float32)
    return Languages.fit(x, found["lang"].to_numpy(dtype=object))


def identify(documents: DataFrame, model: Languages) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) from each whole text.

    Columns of these names are replaced. Null texts and those without a
    letter are ``und`` with score 0, and so is everything if the model has
    learned no language.
    """
    documents = documents.drop("lang_pred", "score")
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                languages, score = model.predict(features(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(languages, pa.string()), pa.array(score, pa.float64())], [*part.schema.names, "lang_pred", "score"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.mapInArrow(run, f"{columns}, lang_pred string, score double").withColumns(
        {"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(lettered, F.col("score")).otherwise(0.0)}
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents, ~held_out)
    return identify(documents.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
