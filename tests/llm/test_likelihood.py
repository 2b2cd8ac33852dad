from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm.context_tree import compute_gram_log_probabilities
from skyledger.llm.corpus import in_fold, read_documents
from skyledger.llm.likelihood import likelihood_scores_query, score_likelihood
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_reference_sql,
    make_documents_df,
    get_fold,
    generate_text,
)
from tests.support import assert_same_rows


class SequentialContextTree:
    """Reference implementation of the original context-tree weighting algorithm, updating one tree path per bit."""

    def __init__(self, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.own = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def decisions(self, text: str | None) -> list[tuple[bytes, str, int]]:
        data = (
            b"\xff" * self.depth
            + b" ".join((text or "").encode().lower().split())
            + b"\xff"
        )
        return [
            (
                data[offset - self.depth : offset][::-1],
                f"{data[offset]:08b}"[:bit_index],
                data[offset] >> 7 - bit_index & 1,
            )
            for offset in range(self.depth, len(data))
            for bit_index in range(8)
        ]

    def step(self, context: bytes, prefix: str, bit: int, learn: bool) -> float:
        """Return the change in the root's log probability for this bit, updating the tree if `learn` is set."""
        delta = 0.0
        for length in range(self.depth, -1, -1):
            node = (context[:length], prefix)
            node_log_p = self.own[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children_log_p = (
                node_log_p if length == self.depth else self.children[node] + delta
            )
            weighted_log_p = max(node_log_p, children_log_p) + math.log(
                (1 + math.exp(-abs(node_log_p - children_log_p))) / 2
            )
            delta = weighted_log_p - self.weighted[node]
            if learn:
                self.counts[node][bit] += 1
                self.own[node], self.children[node], self.weighted[node] = (
                    node_log_p,
                    children_log_p,
                    weighted_log_p,
                )
        return delta


def test_scores_match_sequential_reference(spark, like_a_cluster):
    training_texts = [
        f"the {generate_text(20, n % 7)} and The {generate_text(5, n)}"
        for n in range(25)
    ] + EDGE_CASE_TEXTS
    texts = [
        *training_texts,
        *EDGE_CASE_TEXTS,
        "never 見た before",
        "the and " * 20_000,
    ]
    documents = make_documents_df(spark, texts)
    is_training = F.col("doc_id") < len(training_texts)
    scores = score_likelihood(documents, is_training, depth=4, max_broadcast_units=40)

    tree = SequentialContextTree(depth=4)
    for text in training_texts:
        for decision in tree.decisions(text):
            tree.step(*decision, learn=True)
    for doc_id, row in collect_by_doc_id(scores).items():
        decision_counts = Counter(tree.decisions(texts[doc_id]))
        log_likelihood = sum(
            count * tree.step(*decision, learn=False)
            for decision, count in decision_counts.items()
        )
        assert row.score == pytest.approx(log_likelihood / math.log(10), rel=1e-8)
        assert row.bits_per_byte == pytest.approx(
            -8 * log_likelihood / math.log(2) / decision_counts.total(), rel=1e-8
        )
    expected = run_reference_sql(
        "word_frequency_scores",
        documents=documents,
        training=documents.filter(is_training),
    )
    assert_same_rows(scores.select(*expected.column_names), expected)


def test_next_byte_probabilities_sum_to_one(spark):
    grams = spark.range(1024).selectExpr(
        "id AS gram", "if(id % 9 = 0 AND id < 768, id * id, 0) AS count"
    )
    sums = (
        compute_gram_log_probabilities(grams, depth=1)
        .groupBy(F.shiftright("gram", 8))
        .agg(F.sum(10 ** F.col("log10_p")))
    )
    assert [total for _, total in sums.collect()] == pytest.approx([1] * 4)


def test_scores_sample_corpus(spark, sample_dir):
    documents = read_documents(spark, sample_dir)
    scores = likelihood_scores_query(spark, sample_dir)
    expected = run_reference_sql(
        "word_frequency_scores",
        documents=documents,
        training=documents.filter(~in_fold(2, 7)),
    )
    assert_same_rows(scores.select(*expected.column_names), expected)
    rows = scores.collect()
    assert all(row.held_out == (get_fold(row.doc_id, 7) == 2) for row in rows)
    code_lengths = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert 1 < code_lengths[len(code_lengths) // 2] < 2.6


def test_untrained_model_scores_eight_bits_per_byte_and_preserves_duplicate_rows(spark):
    documents = make_documents_df(
        spark, [{"doc_id": None, "text": text} for text in ("a b", "a b", "c")]
    )
    rows = score_likelihood(
        documents, F.col("doc_id") > 0, depth=1, max_broadcast_units=0
    ).collect()
    assert sorted(row[:5] for row in rows) == [
        (None, 2, 0, 0, 0),
        (None, 3, 0, 0, 0),
        (None, 3, 0, 0, 0),
    ]
    assert [row.bits_per_byte for row in rows] == pytest.approx([8] * 3)


def test_empty_input_returns_no_rows(spark):
    assert (
        score_likelihood(make_documents_df(spark, []), F.lit(True), depth=1).count()
        == 0
    )
