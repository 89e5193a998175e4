import random

import numpy as np
import xxhash

from forecourt.llm import simhash
from forecourt.llm.simhash import Forest, near_duplicates


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _plain_groups(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    return group


def test_groups_match_all_pairs(table, invented, monkeypatch):
    texts = invented(60)
    rng = random.Random(2)
    for t in texts[:12]:  # near copies with one word changed, and exact ones
        words = (t or "").split()
        if words:
            words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), t]
    docs = table([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = {100 - i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = {i: (p, g) for (i, p), g in zip(prints.items(), _plain_groups(prints).values())}
    for shard in (2048, 2):
        monkeypatch.setattr(simhash, "SHARD", shard)
        found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(docs).collect()}
        assert found == expected


def test_every_close_pair_is_linked():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (900, 2)).astype(np.uint64)
    values = np.unique(np.r_[centres[rng.integers(0, 6, 900)] ^ flips[:, 0] ^ flips[:, 1], rng.integers(0, 2**63, 300, dtype=np.uint64)])
    groups = rng.integers(0, 3, len(values))
    found = {(int(a), int(b)) for q, n in Forest(values, groups).links(3, block=100) for a, b in zip(q, n)}
    near = (np.bitwise_count(values[:, None] ^ values) <= 3) & (groups[:, None] == groups)
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b}


def test_empty_table_and_missing_ids(table):
    assert near_duplicates(table([], "doc_id long, text string")).count() == 0
    rows = near_duplicates(table([(None, "a b c d"), (None, None), (7, "a b c d")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows if r.fingerprint) == [(False, 7), (True, 7)]
    assert [r.component_id for r in rows if not r.fingerprint] == [None]
