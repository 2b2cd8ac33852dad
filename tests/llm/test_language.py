from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_documents
from skyledger.llm.language import (
    LanguageIdentifier,
    drop_unidentified,
    language_guesses_query,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    get_fold,
    generate_words,
)


def generate_language_text(lang: str, count: int, seed: int) -> str:
    """Generate text in a synthetic language with a 200-word vocabulary."""
    return " ".join(random.Random(seed).choices(generate_words(200, lang), k=count))


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        {"lang": lang, "text": generate_language_text(lang, 100, n)}
        for lang, num_docs in (("aa", 20), ("bb", 30))
        for n in range(num_docs)
    ]
    rows += [rows[0]] * 40 + [
        {"lang": None, "text": generate_language_text("cc", 100, 0)},
        {"lang": "dd"},
        {"lang": "ee", "text": "1"},
    ]
    return LanguageIdentifier.fit(make_documents_df(spark, rows), sample_texts=20)


def predict_languages(
    spark, identifier: LanguageIdentifier, texts: list[str | None]
) -> list:
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", identifier.identify(F.col("text")).alias("guess")
    )
    return [row.guess for row in sorted(predictions_df.collect())]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = collect_by_doc_id(
        read_documents(spark, sample_dir).select("doc_id", "lang")
    )
    rows = language_guesses_query(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (get_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id].lang for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)


def test_prediction_uses_full_text_and_ignores_case_and_symbols(spark, identifier):
    long_text = f"{generate_language_text('aa', 5000, 1)} {generate_language_text('bb', 400_000, 2)}"
    uppercase_text = generate_language_text("aa", 40, 99).upper().replace(" ", "!! ")
    predictions = predict_languages(spark, identifier, [long_text, uppercase_text])
    assert [(prediction.lang, prediction.rejected) for prediction in predictions] == [
        ("bb", False),
        ("aa", False),
    ]


def test_rejects_low_margins_and_breaks_ties_by_language_frequency(spark, identifier):
    mixed, unseen = predict_languages(
        spark,
        identifier,
        [
            f"{generate_language_text('aa', 3000, 7)} {generate_language_text('bb', 3000, 8)}",
            "天气",
        ],
    )
    assert mixed.rejected and unseen.rejected
    assert (unseen.lang, unseen.margin, unseen.score) == ("bb", 0, 0.5)


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert set(
        predict_languages(spark, identifier, [None, "", " \n", "12 + 34 \U0001f600"])
    ) == {("und", 0, 0, True)}


def test_drop_unidentified_preserves_columns_and_duplicate_rows(spark, identifier):
    documents = make_documents_df(
        spark,
        [{"doc_id": None, "text": generate_language_text("aa", 30, 77)}] * 2
        + [None, "天气"],
    )
    assert drop_unidentified(documents, identifier).collect() == documents.take(2)


def test_untrained_model_returns_undetermined_without_rejecting(spark):
    untrained_model = LanguageIdentifier.fit(make_documents_df(spark, []))
    assert predict_languages(spark, untrained_model, ["some words"]) == [
        ("und", 0, 0, False)
    ]
    assert predict_languages(spark, untrained_model, []) == []


def test_single_language_must_beat_no_dictionary_baseline(spark):
    monolingual_model = LanguageIdentifier.fit(
        make_documents_df(
            spark,
            [
                {"lang": "aa", "text": generate_language_text("aa", 150, n)}
                for n in range(9)
            ],
        )
    )
    assert [
        prediction.rejected
        for prediction in predict_languages(
            spark, monolingual_model, [generate_language_text("aa", 50, 50), "天气"]
        )
    ] == [False, True]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageIdentifier.fit(
            make_documents_df(spark, [{"lang": name, "text": name} for name in "abc"]),
            max_languages=2,
        )
