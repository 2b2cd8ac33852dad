from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.segments import find_maximal_segments
from skyledger.llm.toxicity import THRESHOLD, ToxicityModel, toxicity_scores_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    get_fold,
    generate_words,
)

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["zzorblat", "zzunkwit", "zzarfle"]


def generate_non_toxic_text(num_words: int, seed: int) -> str:
    return " ".join(
        random.Random(seed).choices(generate_words(300, "polite"), k=num_words)
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def brute_force_max_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse to its left and right."""
    segments = [
        (i, j - 1, sum(scores[i:j]))
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    best = max(
        segments,
        key=lambda segment: (segment[2], segment[0] - segment[1]),
        default=(0, 0, 0),
    )
    if best[2] <= 0:
        return []
    return [
        *brute_force_max_segments(scores, start, best[0]),
        best,
        *brute_force_max_segments(scores, best[1] + 1, end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=40))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(hits, gap=-2) == brute_force_max_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        f"{generate_non_toxic_text(30, n)} {TOXIC_WORDS[n % 3] if n % 4 == 0 else ''} {generate_non_toxic_text(30, -n)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]),
        make_labels_df(spark, labels),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    toxic_passage = " ".join(TOXIC_WORDS * 2)
    text = f"{generate_non_toxic_text(100_000, 1)} {toxic_passage} {generate_non_toxic_text(200_000, 2)} {toxic_passage.upper()}!!"
    toxic_row, non_toxic_row = sorted(
        model.score(
            make_documents_df(spark, [text, generate_non_toxic_text(300_000, 3)])
        ).collect()
    )
    assert [passage[:2] for passage in toxic_row.passages] == [
        (100_000, 100_005),
        (300_006, 300_011),
    ]
    assert (
        toxic_row.score > 0.9
        and non_toxic_row.score < THRESHOLD
        and non_toxic_row.passages == []
    )


def test_unseen_toxic_word_variant_is_scored_by_stem(spark, model):
    assert (
        model.score(
            make_documents_df(spark, [f"{generate_non_toxic_text(20, 5)} zzorblats"])
        )
        .first()
        .score
        > THRESHOLD
    )


def test_learns_shared_stem_from_few_documents_but_not_repeated_word(spark):
    def generate_stem_variants(seed: object) -> str:
        return " ".join(f"zzimp{suffix}" for suffix in generate_words(4, seed))

    repeated_word = "zzolly " * 40
    snippets = (
        [f"{generate_stem_variants(n)} {repeated_word}" for n in range(3)]
        + TOXIC_WORDS * 12
        + [""] * 120
    )
    documents = make_documents_df(
        spark,
        [
            f"{generate_non_toxic_text(60, n)} {snippet}"
            for n, snippet in enumerate(snippets)
        ],
    )
    fitted_model = ToxicityModel.fit(
        documents,
        make_labels_df(
            spark, [(n, int(bool(snippet))) for n, snippet in enumerate(snippets)]
        ),
    )
    unseen_df = make_documents_df(
        spark,
        [
            f"{generate_non_toxic_text(60, 999)} {snippet}"
            for snippet in (generate_stem_variants("unseen"), repeated_word)
        ],
    )
    shared_stem_row, repeated_word_row = sorted(fitted_model.score(unseen_df).collect())
    assert shared_stem_row.score > THRESHOLD > repeated_word_row.score


def test_edge_case_and_duplicate_rows_score_below_threshold(spark, model):
    rows = model.score(
        make_documents_df(
            spark, [{"doc_id": None, "text": text} for text in EDGE_CASE_TEXTS * 2]
        )
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 < row.score < THRESHOLD and not row.passages for row in rows
    )
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    documents = make_documents_df(spark, TOXIC_WORDS)
    untrained_model = ToxicityModel.fit(documents, make_labels_df(spark, []))
    assert all(row.score < 0.02 for row in untrained_model.score(documents).collect())


def test_held_out_f1_score_exceeds_minimum(spark, sample_dir):
    rows = collect_by_doc_id(toxicity_scores_query(spark, sample_dir))
    assert all(row.held_out == (get_fold(row.doc_id, 4) == 2) for row in rows.values())
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1
        for row in rows.values()
    )
    labels = [
        row
        for row in read_corpus_table(spark, sample_dir, "labels").collect()
        if rows[row.doc_id].held_out
    ]
    true_positives = sum(label.toxic * rows[label.doc_id].predicted for label in labels)
    assert (
        2
        * true_positives
        / sum(label.toxic + rows[label.doc_id].predicted for label in labels)
        > 0.7
    )
