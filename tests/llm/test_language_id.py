"""Tests for language identification. All languages are synthetic."""

import random

import pytest

from tests.llm.texts import random_text, table
from tricorne.llm.language_id import MAX_LANGUAGES, LanguageIdentifier

SYLLABLES_BY_LANG = {
    "aa": "ka lo mi ne su",
    "bb": "sch ver ung ei dt",
    "cc": "ет ов на ри ст",
}
LABELLED_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    rows = [
        (random_text(rng, 80, SYLLABLES_BY_LANG[lang]), lang)
        for lang in ["aa", "bb", "bb", "cc"] * 15
    ]
    return (
        rows
        + [(None, "aa"), ("", "dd"), ("123", "dd"), ("unlabelled", None)]
        + rows[:1] * 200
    )


@pytest.fixture(scope="module")
def identifier(spark, training):
    return LanguageIdentifier.fit(
        table(spark, training, LABELLED_SCHEMA, clashing=["draw", "word", "count"])
    )


def predict_languages(spark, identifier, texts):
    docs = table(spark, list(enumerate(texts)), clashing=["lang_pred", "score", "lang"])
    return (
        identifier.identify(docs)
        .orderBy("doc_id")
        .select("lang_pred", "rejected", "score")
        .collect()
    )


def test_identifies_unseen_texts_case_insensitively_using_full_text(spark, identifier):
    rng = random.Random(1)
    languages = [*SYLLABLES_BY_LANG] * 10
    texts = [random_text(rng, 20, SYLLABLES_BY_LANG[lang]) for lang in languages]
    texts += [
        texts[2].upper().replace(" ", "!! 7 "),
        f"{texts[0]} " * 200 + random_text(rng, 200_000, SYLLABLES_BY_LANG["bb"]),
    ]
    predictions = predict_languages(spark, identifier, texts)
    assert [row[:2] for row in predictions] == [
        (lang, False) for lang in [*languages, "cc", "bb"]
    ]
    assert all(0 < row.score <= 1 for row in predictions)


def test_rejects_unidentifiable_texts(spark, identifier):
    texts = [
        None,
        "",
        " 12 ?! ",
        "q",
        random_text(random.Random(2), 300, "αβ γε δη ζω θυ"),
    ]
    predictions = predict_languages(spark, identifier, texts)
    assert [tuple(row) for row in predictions[:4]] == [("und", True, 0.0)] * 3 + [
        ("bb", True, 0.0)
    ]
    assert predictions[4].rejected and predictions[4].lang_pred in SYLLABLES_BY_LANG


def test_drop_rejected_returns_accepted_rows_unchanged(spark, identifier, training):
    rows = [(None, training[0][0]), (1, training[1][0]), (1, training[1][0]), (2, None)]
    accepted_df = identifier.drop_rejected(
        table(spark, rows, clashing=["rejected"])
    ).orderBy("doc_id")
    assert [tuple(row) for row in accepted_df.collect()] == [
        (*row, "extra") for row in rows[:3]
    ]
    assert identifier.identify(table(spark, [])).collect() == []


def test_training_sample_is_bounded_and_ignores_row_order_and_duplicates(
    spark, training
):
    def fit(rows):
        return LanguageIdentifier.fit(
            table(spark, rows, LABELLED_SCHEMA), sample_docs=1, dictionary_bytes=500
        )

    model = fit(training)
    deduplicated_model = fit(list(dict.fromkeys(training))[::-1])
    assert model == deduplicated_model and sorted(model.dictionaries) == [
        *SYLLABLES_BY_LANG
    ]
    for dictionary in model.dictionaries.values():
        assert len(dictionary) <= 500 and any(
            {*dictionary.decode().split()} <= {*text.split()}
            for text, _ in training[:60]
        )


def test_fit_with_zero_one_and_too_many_languages(spark, training):
    def fit(rows):
        return LanguageIdentifier.fit(table(spark, rows, LABELLED_SCHEMA))

    text = training[0][0]
    assert predict_languages(spark, fit([]), [text]) == [("und", True, 0.0)]
    assert [
        row[:2] for row in predict_languages(spark, fit(training[:1]), [text, "qqq"])
    ] == [("aa", False), ("aa", True)]
    with pytest.raises(ValueError, match="languages"):
        fit([("a", str(i)) for i in range(MAX_LANGUAGES + 1)])
