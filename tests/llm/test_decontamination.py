import re

from forecourt.llm.decontamination import benchmark_hits


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items):
    words, hit, found = _words(text), set(), set()
    for item, other in items:
        other = _words(other)
        n = min(10, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_hits_match_every_window(table, invented):
    texts = invented(80, words=60, vocabulary=40)
    items = [(i, " ".join((texts[i] or "").split()[3:25])) for i in range(40)]
    items += [(40, None), (41, ""), (42, "A"), (43, "?"), (9, "a B"), (None, "a"), (44, texts[1]), (45, texts[1])]
    docs = table([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, table(items, "item_id long, text string")).collect()}
    expected = {i: _plain(t, [x for x in items if x[0] is not None]) for i, t in enumerate(texts)}
    assert found == expected
    assert sum(bool(e[1]) for e in expected.values()) > 20


def test_empty_tables(table):
    docs, none = table([(1, "a b c")], "doc_id long, text string"), table([], "doc_id long, text string")
    items = table([], "item_id long, text string")
    row = benchmark_hits(docs, items).first()
    assert (row.n_words, row.n_hit, row.n_items, row["items"]) == (3, 0, 0, [])
    assert benchmark_hits(none, items).count() == 0
