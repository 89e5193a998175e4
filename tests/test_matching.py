"""Nearly equal names, against comparing every name with every other."""

import random
from itertools import combinations

import pytest

from forecourt.plans.matching import names_to_compare, similar_names


def pieces(name):
    return {name[i : i + 3] for i in range(max(1, len(name) - 2))}


def invented_names(rng, n):
    """Names made up for the test: short and long ones, each with misspelt copies."""
    parts = ["ard", "bek", "cor", "dal", "fen", "gat", "har", "ken", "ley", "mon", "\u0142o", "x", "\U0001f600"]
    out = {"a", "b", "ab", "abc", "abcd", "aaa", "aaaa", "aaaaa", "abab", "ababab", "abcabc"}
    for _ in range(n):
        name = "".join(rng.choices(parts, k=rng.choice([1, 2, 3, 5, 8, 12, 30, 90]))) + rng.choice([" motors", " car traders", ""])
        out.add(name)
        for _ in range(3):
            at = rng.randrange(len(name))
            name = name[:at] + rng.choice(["", "z", name[at] * 2]) + name[at + 1 :] or "a"
            out.add(name)
    return sorted(out)


@pytest.mark.parametrize("tenths", [3, 5, 7, 9])
def test_every_similar_pair_is_found(spark, tenths):
    names = invented_names(random.Random(tenths), 60)
    found = similar_names(spark.createDataFrame([(n,) for n in names * 2], "name string"), tenths).collect()
    sets = {n: pieces(n) for n in names}
    overlap = {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in combinations(names, 2)}
    expected = {pair: shared / either for pair, (shared, either) in overlap.items() if 10 * shared >= tenths * either}
    assert len(found) == len(expected) > 100
    assert {(r.name_a, r.name_b): r.similarity for r in found} == expected


def test_names_with_one_rare_piece_in_common_are_not_all_compared(spark):
    rng = random.Random(1)
    names = sorted({"qzx" + "".join(rng.choices("abcdefgh", k=17)) for _ in range(400)})
    compared = names_to_compare(spark.createDataFrame(list(enumerate(names)), "id long, name string"), 7)
    assert compared.count() < len(names)
