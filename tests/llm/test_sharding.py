import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.sharding import Permutation, shuffled_shards


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 3000), st.integers(0, 1000))
def test_permutation_is_a_bijection_and_inverts(size, seed):
    order = Permutation(size, seed)
    places = order.place(np.arange(size))
    assert sorted(places) == list(range(size))
    assert (order.row(places) == np.arange(size)).all()


def test_shards_are_even_gapless_and_repeatable(table, invented):
    texts = invented(150)
    docs = table([(None if i == 3 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = shuffled_shards(docs, 7).collect()
    assert len(rows) == len(texts)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for r in rows:
        data = (texts[3 if r.doc_id is None else r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    again = shuffled_shards(docs.repartition(5), 7).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert sorted(map(str, shuffled_shards(docs, 7, seed=1).collect())) != sorted(map(str, rows))


def test_few_rows(table):
    assert shuffled_shards(table([], "doc_id long, text string"), 4).count() == 0
    assert [r.slot for r in shuffled_shards(table([(1, "a"), (2, None)], "doc_id long, text string"), 4).collect()] == [0, 0]
