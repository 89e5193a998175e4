import re

import pyarrow as pa

from forecourt.llm import text
from forecourt.llm.text import ALPHANUMERIC, SPACED, pieces, whole_groups, words


def test_words_match_the_patterns(invented, monkeypatch):
    texts = invented(80)
    for values, pattern in ((ALPHANUMERIC, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"), (SPACED, "[^\x20\x09-\x0d]+")):
        seen = {}
        for chunk in (1 << 18, 7):
            monkeypatch.setattr(text, "_CHUNK", chunk)
            found = words(pa.array(texts)[0:], values)
            for i, t in enumerate(texts):
                lower = re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
                expected = re.findall(pattern, lower)
                hashes = found.hashes[found.bounds[i] : found.bounds[i + 1]].tolist()
                assert len(hashes) == len(expected)
                for word, h in zip(expected, hashes):
                    assert seen.setdefault(word, h) == h
        assert len(set(seen.values())) == len(seen)


def test_sliced_and_empty_arrays():
    whole = pa.array(["a b", None, "c", "d e f"])
    assert words(whole[2:], SPACED).counts.tolist() == [1, 3]
    assert words(pa.array([], pa.string()), SPACED).counts.tolist() == []


def test_pieces_keep_every_text():
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", None, "b" * 9, "", "cc", "d"])], ["text"])
    cut = list(pieces(iter([batch]), "text", 4))
    assert [x for b in cut for x in b.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert [b.num_rows for b in cut] == [2, 1, 3]


def test_whole_groups_never_split_a_key():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    for size in range(1, 11):
        batches = [pa.RecordBatch.from_arrays([pa.array(keys[i : i + size])], ["k"]) for i in range(0, 10, size)]
        groups = [t.column("k").to_pylist() for t in whole_groups(iter(batches), ["k"])]
        assert sum(groups, []) == keys
        assert all(a[-1] != b[0] for a, b in zip(groups, groups[1:]))
