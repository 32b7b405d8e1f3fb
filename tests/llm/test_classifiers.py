import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsorlab.llm import language_id, toxicity
from tests.llm.conftest import prose

# Made-up sentences of three languages, and made-up insults.
SPOKEN = {"en": "the house is near the water and this is what they think",
          "de": "das haus steht nicht weit vom wasser und wir sind gern dort",
          "fr": "la maison est près de l'eau et nous y sommes très souvent"}
ODD_TEXTS = [None, "", " \n", "123 !?", "x", "ß", "the " * 40_000]


def mixed_words(text, number):
    words = text.split()
    return " ".join(words[(number * 5 + i * 7) % len(words)] for i in range(6))


def test_languages_of_unseen_texts(spark, make_docs):
    examples = spark.createDataFrame([(mixed_words(t, n), lang) for lang, t in SPOKEN.items() for n in range(9)]
                                     + [(None, "en"), ("nothing", None)], "text string, lang string")
    model = language_id.fit_languages(examples)
    texts = [mixed_words(t, n).upper() + "!" for t in SPOKEN.values() for n in range(20, 25)]
    rows = {r.doc_id: r for r in language_id.identify_languages(make_docs(texts + ODD_TEXTS), model).collect()}
    assert [rows[i].lang_pred for i in range(15)] == ["en"] * 5 + ["de"] * 5 + ["fr"] * 5
    assert [rows[15 + i].lang_pred == "und" for i in range(7)] == [True] * 4 + [False] * 3
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[15].ambiguous
    assert rows[21].lang_pred == "en"


def test_languages_without_examples(make_docs):
    assert language_id.fit_languages(make_docs(["a"])) is None
    row = language_id.identify_languages(make_docs(["a"]), None).first()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert language_id.identify_languages(make_docs([]), None).collect() == []


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 40])
def test_codewords_differ_and_correct_errors(n):
    codes = language_id.codewords(n)
    assert len({tuple(row) for row in codes}) == n
    assert all(abs(column.sum()) < n for column in codes.T)
    if n > 3:
        distance = (codes[:, None] != codes[None]).sum(axis=2) + 99 * np.eye(n)
        assert distance.min() >= 3  # one wrong bit is always corrected


def test_ordinal_fit_finds_shared_weights():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 2))
    chance = rng.logistic(size=6000)
    grades = ((x @ [2, -1] + chance)[:, None] > [0.5, 2]).sum(axis=1)
    rows, features = np.repeat(np.arange(6000), 2), np.tile([0, 1], 6000)
    weights, thresholds = toxicity.fit_ordinal(rows, features, x.ravel(), grades, 2)
    assert weights == pytest.approx([2, -1], abs=0.2) and thresholds == pytest.approx([0.5, 2], abs=0.2)


def test_toxic_texts_are_found(spark, make_docs):
    insults = ["dunderhead", "nincompoop", "blatherskite"]
    texts = []
    for n in range(440):
        words = prose(n, 40).split()
        if n % 4 == 0:
            for k in range(1 + n % 3 * 3):
                words[5 + 3 * k] = insults[(n + k) % 3].upper() + "!"
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7, None)],
                                   "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.severities(make_docs(texts + ODD_TEXTS), labels).collect()}
    assert len(rows) == 447
    assert [rows[i].toxic for i in range(400, 440)] == [i % 4 == 0 for i in range(400, 440)]
    assert not any(rows[440 + i].toxic for i in range(7))
    assert all(0 <= r.severity <= 2 for r in rows.values())


def test_labels_of_one_kind_give_no_model(spark, make_docs):
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    row = toxicity.severities(make_docs(["a"]), labels).first()
    assert row.severity is None and row.toxic is False
    assert toxicity.severities(make_docs([]), labels.filter(F.lit(False))).collect() == []
