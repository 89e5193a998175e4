import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "Ré", "tu", "ß", "zen", "o'", "42"]


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table; a clashing extra column comes with every one."""

    def build(rows, schema):
        return spark.createDataFrame([(*r, "extra") for r in rows], f"{schema}, value string")

    return build


@pytest.fixture()
def invented():
    """Invented texts of words from a small vocabulary, with odd ones among them."""

    def texts(n, words=40, vocabulary=60, seed=1):
        rng = random.Random(seed)
        known = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(vocabulary)]
        made = [rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t", "  ", ", "]).join(rng.choices(known, k=rng.randint(0, words))) for _ in range(n)]
        return [*made, None, "", "  \n\t ", "!?", "a", "A b", made[0], " ".join(rng.choices(known, k=30_000)), "\x00 \x1f  x"]

    return texts
