import random

import pytest
from pyspark.sql import functions as F

from forecourt.llm.language import fit, identify
from forecourt.sources.tables import read_table

# Invented words with letter habits of their own stand for languages.
HABITS = {"en": "the wh ing th er", "de": "sch ei ung ach er", "fr": "eau ou que oi é", "es": "ción ñ os la ie"}


@pytest.fixture(scope="module")
def labelled(table):
    rng = random.Random(1)
    texts = [(lang, " ".join("".join(rng.choices(parts.split(), k=3)) for _ in range(30))) for lang, parts in HABITS.items() for _ in range(40)]
    return table([(i, lang, text) for i, (lang, text) in enumerate(texts)], "doc_id long, lang string, text string")


def test_languages_within_and_across_families(labelled):
    held_out = F.col("doc_id") % 4 == 2
    rows = identify(labelled, fit(labelled, ~held_out)).where(held_out).collect()
    assert all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in rows)


def test_odd_texts_and_clashing_columns(table, labelled):
    model = fit(labelled, F.lit(True))
    odd = [(1, None, "x"), (2, "", None), (3, "42 %%% \n", ""), (4, "é", ""), (5, "the whing " * 50_000, ""), (6, "дом", "")]
    rows = identify(table(odd, "doc_id long, text string, lang_pred string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and [r.score for r in rows[:3]] == [0.0] * 3
    assert all(r.lang_pred in HABITS and 0 <= r.score <= 1 for r in rows[3:])
    assert rows[4].lang_pred == "en" and rows[4].value == "extra"


def test_no_or_one_language_to_learn(table, labelled):
    none = table([(1, None, "a text"), (2, "en", None)], "doc_id long, lang string, text string")
    assert {r.lang_pred for r in identify(labelled, fit(none, F.lit(True))).collect()} == {"und"}
    one = fit(labelled.where("lang = 'fr'"), F.lit(True))
    assert {r.lang_pred for r in identify(labelled, one).collect()} == {"fr"}
    assert identify(labelled.limit(0), one).count() == 0


def test_held_out_accuracy(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(documents, fit(documents, ~held_out)).where(held_out & F.col("lang").isNotNull())
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
