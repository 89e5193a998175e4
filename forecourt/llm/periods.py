"""Find stretches of a text that repeat themselves, and collapse them.

A run is a stretch of words with a period: words that far apart are equal.
Suffixes of a text are put in order by prefix doubling, and neighbours are
united by the number of words they share, longest first, as in Kruskal's
algorithm. Each class keeps its positions in order. Two positions that become
neighbours in a class, no further apart than the words they share, start a run:
their distance is its smallest period, since a smaller one would have put
another position of the class between them.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text import mixed, pieces, words

#: Each byte's value in a word's hash, case kept; 0 for ASCII white space.
_EXACT = np.arange(1, 257, dtype=np.uint64)
_EXACT[[9, 10, 11, 12, 13, 32]] = 0


def _shared(tokens: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share ``least`` tokens or more, and how many they share.

    ``ends`` says where the text of each position ends.
    """
    order = np.argsort(tokens, kind="stable")
    new = np.r_[True, tokens[order][1:] != tokens[order][:-1]]
    rank = np.empty(len(tokens), np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    tied = order[~(new & np.r_[new[1:], True])]
    levels, held, step = [rank.astype(np.int32)], tied, 1
    while len(tied):
        after = tied + step
        rest = np.where(after < ends[tied], rank[np.minimum(after, len(rank) - 1)], -1)
        by = np.argsort(rank[tied] * (len(rank) + 1) + rest, kind="stable")
        tied, rest = tied[by], rest[by]
        head = rank[tied]
        new = np.r_[True, (head[1:] != head[:-1]) | (rest[1:] != rest[:-1])]
        place = head + np.arange(len(tied)) - np.searchsorted(head, head)
        rank[tied] = place[np.flatnonzero(new)[np.cumsum(new) - 1]]
        tied = tied[~(new & np.r_[new[1:], True])]
        step *= 2
        if step <= least:
            held = tied
        if len(tied):
            levels.append(rank.astype(np.int32))
    held = held[np.argsort(rank[held])]
    a, b = held[:-1], held[1:]
    same = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + same, b + same
        inside = np.flatnonzero((x < ends[a]) & (y < ends[b]))
        same[inside] += (levels[k][x[inside]] == levels[k][y[inside]]).astype(np.int64) << k
    enough = same >= least
    return a[enough], b[enough], same[enough]


def _starts(a: np.ndarray, b: np.ndarray, same: np.ndarray, exponent: int, shortest: int) -> np.ndarray:
    """Unite positions by decreasing ``same``; (position, period, shared tokens) of new neighbours within a run."""
    order = np.argsort(-same, kind="stable")
    home: dict[int, list[int]] = {}
    found: list[tuple[int, int, int]] = []
    for i, j, n in zip(a[order].tolist(), b[order].tolist(), same[order].tolist()):
        large, small = home.get(i) or [i], home.get(j) or [j]
        if len(large) < len(small):
            large, small = small, large
        reach = n // (exponent - 1)
        last = -1
        for k, x in enumerate(small):
            at = bisect(large, x)
            before = large[at - 1] if at else -1
            if before != last and 0 <= before and x - before <= reach and x - before + n >= shortest:
                found.append((before, x - before, n))
            if at < len(large):
                after = large[at]
                if after - x <= reach and after - x + n >= shortest and (k + 1 == len(small) or small[k + 1] > after):
                    found.append((x, after - x, n))
            large.insert(at, x)
            home[x] = large
            last = x
        home[i] = home[j] = large
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def runs(tokens: np.ndarray, bounds: np.ndarray, exponent: int, shortest: int) -> np.ndarray:
    """``(start, length, period)`` of all runs in each text, by start, then period.

    Text t owns the tokens ``bounds[t]`` to ``bounds[t + 1]``.
    """
    if not len(tokens):
        return np.zeros((0, 3), np.int64)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own = mixed(tokens + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # no suffix is like another text's
    least = min(max(shortest - p, (exponent - 1) * p) for p in range(1, max(2, shortest)))
    start, period, same = _starts(*_shared(own, bounds[1:][owner], least), exponent, shortest).T
    first = start == bounds[:-1][owner[start]]
    whole = first | (own[start - 1] != own[start - 1 + period])
    found = np.stack([start, same + period, period], axis=1)[whole]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def find_runs(documents: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every whole text.

    ``runs`` lists each longest stretch of ``shortest`` words or more that
    repeats its first ``period`` words ``exponent`` times or more (2 at
    least), the last time perhaps in part, as ``(start, length, period)`` by
    start, then period. ``collapsed`` is the text's words joined by one space,
    with only the first period of every run. Words lie between ASCII white
    space and are compared exactly. Null and empty texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 2 << 20):
            found = words(batch.column("text"), _EXACT)
            every = runs(found.hashes, found.bounds, exponent, shortest)
            change = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(change, every[:, 0] + every[:, 2], 1)
            np.add.at(change, every[:, 0] + every[:, 1], -1)
            keep = np.cumsum(change[:-1]) == 0
            texts = []
            for text, a, b in zip(batch.column("text").cast(pa.binary()), found.bounds, found.bounds[1:]):
                parts = text.as_py().split() if text.is_valid else []
                texts.append(b" ".join(parts if keep[a:b].all() else compress(parts, keep[a:b])))
            text_of = np.searchsorted(found.bounds, every[:, 0], side="right") - 1
            every[:, 0] -= found.bounds[text_of]
            offsets = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
            items = pa.StructArray.from_arrays([pa.array(c) for c in every.T], ["start", "length", "period"])
            columns = [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    rows = documents.select("doc_id", F.col("text").cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))

    def line(r: Column) -> Column:
        return F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))

    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
