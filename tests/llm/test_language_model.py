import re
from collections import Counter
from math import log10

import numpy as np
import pytest

from forecourt.llm import language_model
from forecourt.llm.language_model import fit, score


def _tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def _plain(texts):
    """Every token's probability after another, from plain counts."""
    pairs = Counter((a, b) for t in texts for a, b in zip(["<start>", *_tokens(t)], _tokens(t)))
    kinds = Counter(b for _, b in pairs)
    words = Counter(w for t in texts for w in _tokens(t))

    def discount(counts):
        n = [max(1, sum(c == i for c in counts)) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05 * (1 if i == 1 else 2 if i == 2 else 3)) for i in (1, 2, 3))]

    d2, d1 = discount(pairs.values()), discount(kinds.values())

    def chance(a, b):
        total = sum(kinds.values())
        lower = max(kinds[b] - d1[min(kinds[b], 3)], 0) / total + sum(d1[min(k, 3)] for k in kinds.values()) / total / (len(words) + 1)
        after = [n for (x, _), n in pairs.items() if x == a]
        if not after:
            return lower
        return max(pairs[a, b] - d2[min(pairs[a, b], 3)], 0) / sum(after) + sum(d2[min(n, 3)] for n in after) / sum(after) * lower

    return chance, words


def test_scores_match_plain_counts(table, invented, monkeypatch):
    monkeypatch.setattr(language_model, "_GATHER", 500)
    texts = [t for t in invented(60) if len(t or "") < 5000]
    docs = table([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    new = ["never seen words", texts[0] + " never", None]
    chance, words = _plain(texts)
    total = sum(words.values())
    assert sum(chance(next(iter(words)), w) for w in [*words, "unknown"]) == pytest.approx(1)
    for shards in (1, 16, 256):
        model = fit(docs, shards)
        rows = [*score(docs, model).collect(), *score(table([(i + len(texts), t) for i, t in enumerate(new)], "doc_id long, text string"), model).collect()]
        assert len(rows) == len(texts) + 3
        for r in rows:
            own = _tokens([*texts, *new][r.doc_id])
            assert (r.n_tokens, r.n_known, model.tokens) == (len(own), sum(w in words for w in own), total)
            assert r.base_score == pytest.approx(sum(log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in own))
            assert r.score == pytest.approx(sum(log10(chance(a, b)) for a, b in zip(["<start>", *own], own)))


def test_nothing_to_learn_from(table):
    none = table([], "doc_id long, text string")
    rows = score(table([(1, "a b")], "doc_id long, text string"), fit(none)).collect()
    assert (rows[0].n_tokens, rows[0].n_known) == (3, 0) and np.isfinite(rows[0].score)
    assert score(none, fit(none)).count() == 0


def test_pairs_of_a_very_frequent_word_lie_in_many_shards():
    words = np.random.default_rng(0).integers(0, 1 << 64, 200_000, dtype=np.uint64, endpoint=False)
    first = np.where(np.arange(len(words)) % 2, words[0], words[::-1])  # one word before half of all others
    keys = np.sort(language_model._pair(first, words))
    for shards, share in ((64, 0.1), (1024, 0.03)):
        assert np.diff(language_model._cuts(keys, shards)).max() < share * len(keys)
