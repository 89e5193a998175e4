import hashlib
import random

import pytest

from forecourt.llm.periods import find_runs, run_summary


def brute(words, exponent, shortest):
    """Runs by trying every start and period."""
    out = set()
    for p in range(1, len(words) // exponent + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            if j > i and length >= max(shortest, exponent * p):
                part = words[i : i + length]
                if not any(part[q:] == part[:-q] for q in range(1, p)):
                    out.add((i, length, p))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {k for i, n, p in runs for k in range(i + p, i + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("exponent, shortest", [(4, 6), (2, 2), (3, 10)])
def test_runs_match_trying_every_start(table, invented, exponent, shortest):
    rng = random.Random(exponent)
    texts = invented(30)
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(80)]
    texts += [" ".join((rng.choices("abc", k=rng.randint(1, 6)) * 9)[: rng.randint(5, 50)] + rng.choices("abc", k=5)) for _ in range(80)]
    texts += ["a A a A a A a A a", "a a a a"]
    found = find_runs(table(list(enumerate(texts)), "doc_id long, text string"), exponent, shortest).collect()
    assert len(found) == len(texts)
    for r in found:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        if len(words) > 1000:
            continue
        runs = brute(words, exponent, shortest)
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        assert r.collapsed == collapse(words, runs)


def test_very_long_texts(table):
    block = [str(i) for i in range(1000)]
    texts = [" ".join(block * 100), " ".join(["x"] * 50_000), " ".join(map(str, range(50_000)))]
    found = {r.doc_id: r for r in find_runs(table(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [[tuple(x) for x in found[i].runs] for i in range(3)] == [[(0, 100_000, 1000)], [(0, 50_000, 1)], []]
    assert [found[i].collapsed for i in range(3)] == [" ".join(block), "x", texts[2]]


def test_summary_names_the_longest_run(table):
    docs = table([(1, "q " + "a b " * 4 + "r " + "c d " * 4), (2, None)], "doc_id long, text string")
    one, two = run_summary(find_runs(docs)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 8, 2, 4000, digest("1,8,2\n10,8,2\n"), digest("q a b r c d"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_empty_table(table):
    assert find_runs(table([], "doc_id long, text string")).count() == 0
