"""Passage-level toxicity scoring, so that a few toxic lines in a long text are not diluted.

1. Words and stems significantly associated with toxic documents are scored by their log-odds under a
   Dirichlet prior (Monroe et al., 2008). All other words are pooled and share one negative score.
2. A linear scan finds every maximal scoring passage of a text.
3. Passage scores in clean text follow an extreme value distribution (Karlin and Altschul, 1990), which
   is used to convert each score to a p-value adjusted for text length.
4. The evidence is summed over passages and converted to a probability by logistic calibration.

Steps 3 and 4 are fitted on out-of-fold scores, so no document is scored by a lexicon trained on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    hash_strings,
    map_texts,
    sizes_to_offsets,
    iter_chunk_slices,
    pre_aggregate,
    split_words,
)
from skyledger.llm.corpus import (
    in_fold,
    read_corpus_table,
    read_documents,
    text_or_empty,
)
from skyledger.llm.segments import find_maximal_segments
from skyledger.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3
SIGNIFICANCE_LEVEL = 0.05

_FOLDS = 5
_STEM_CHARACTERS = 5
# Cap each document's contribution to a stem's count, so that a very long text cannot dominate.
_MAX_FORMS = 4
# Dirichlet prior strength in pseudo-counts per term, split between the classes in corpus-wide proportions.
_PRIOR_MENTIONS = 10.0
# Minimum log-likelihood ratio for a term to be included in the lexicon (about 3.5 standard deviations).
_MIN_LOG_LIKELIHOOD = 6.0
_MIN_GAP_PENALTY = 1e-3
_PASSAGE_TYPE = pa.struct(
    [("first_word", pa.int32()), ("last_word", pa.int32()), ("log_odds", pa.float64())]
)


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return word hashes (row 0) and stem hashes (row 1), after lowercasing and trimming punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
    )
    return np.stack(
        [
            hash_strings(normalized),
            hash_strings(
                pc.utf8_slice_codeunits(normalized, 0, _STEM_CHARACTERS), seed=1
            ),
        ]
    )


class Lexicon(NamedTuple):
    """Sorted hashes of toxic ``terms``, their ``log_odds``, and the ``gap`` score for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    gap: float

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count and all maximal scoring passages of each text."""
        words = split_words(texts)
        terms = _hash_terms(words.vocabulary)
        indices = np.searchsorted(self.terms, terms)
        in_lexicon = np.append(self.terms, 0)[indices] == terms
        scores = (np.append(self.log_odds, 0.0)[indices] * in_lexicon).max(axis=0)[
            words.codes
        ]
        passages = []
        for start, end in pairwise(sizes_to_offsets(words.sizes)):
            positions = np.flatnonzero(scores[start:end])
            passages.append(
                find_maximal_segments(
                    zip(positions.tolist(), scores[start + positions].tolist()),
                    self.gap,
                )
            )
        columns = [pa.array(words.sizes), pa.array(passages, pa.list_(_PASSAGE_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_words", "passages"])


def _scan_passages(
    df: DataFrame, lexicon: Broadcast, passthrough_col: str
) -> DataFrame:
    result_type = "n_words long, passages array<struct<first_word: int, last_word: int, log_odds: double>>"
    scan = map_texts(
        lambda texts: Lexicon(*lexicon.value).scan(texts), result_type, F.col("text")
    )
    return df.select(passthrough_col, scan.alias("scan")).select(
        passthrough_col, "scan.*"
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast lexicon and its calibration parameters.

    A clean text of n words has about ``rate * n * exp(-decay * s)`` passages that score s or more. The
    log-odds of toxicity are ``intercept + slope * evidence``.
    """

    lexicon: Broadcast
    rate: float
    decay: float
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_terms: int = 200_000,
    ) -> ToxicityModel:
        """Fit on up to ``max_examples`` labelled ids, sampled by hash, keeping the top ``max_terms`` terms.

        ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels and ids are ignored, conflicting
        labels resolve to toxic, and identical texts are deduplicated. If there are no toxic examples, every
        text scores near 0.
        """
        spark = documents.sparkSession
        with scratch_scope(spark):
            examples = materialize(
                _sample_training_examples(documents, labels, max_examples)
            )
            # Broadcast plain tuples so that workers without this package can deserialize them.
            *fold_lexicons, full_lexicon = (
                spark.sparkContext.broadcast(tuple(lex))
                for lex in _fit_lexicons(examples, max_terms)
            )
            fold_dfs = (
                _scan_passages(examples.filter(f"fold = {fold}"), lex, "toxic")
                for fold, lex in enumerate(fold_lexicons)
            )
            out_of_fold_df = materialize(reduce(DataFrame.union, fold_dfs))
            model = cls(
                full_lexicon,
                *_fit_null_distribution(out_of_fold_df.filter("NOT toxic")),
            )
            calibration_data = out_of_fold_df.select(
                "toxic", _evidence_score(model._with_p_values()).alias("evidence")
            ).toArrow()
        intercept, slope = _fit_logistic_calibration(
            calibration_data["evidence"].to_numpy(),
            calibration_data["toxic"].to_numpy(),
        )
        return replace(model, intercept=intercept, slope=slope)

    def _with_p_values(self) -> Column:
        def add_p_value(passage: Column) -> Column:
            expected_count = (
                self.rate * F.col("n_words") * F.exp(-self.decay * passage["log_odds"])
            )
            return passage.withField(
                "p_value", F.greatest(-F.expm1(-expected_count), F.lit(1e-300))
            )

        return F.transform("passages", add_p_value)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the toxicity probability ``score`` and the significant ``passages`` for each row.

        Each passage has zero-based ``first_word`` and ``last_word`` indices, ``log_odds`` and ``p_value``.
        Null and empty texts have no passages and get the same score as any text with no toxic words.
        """
        passages_df = _scan_passages(documents, self.lexicon, "doc_id").select(
            "doc_id", self._with_p_values().alias("passages")
        )
        log_odds = self.intercept + self.slope * _evidence_score(F.col("passages"))
        return passages_df.select(
            "doc_id",
            (1 / (1 + F.exp(-log_odds))).alias("score"),
            _filter_significant(F.col("passages")).alias("passages"),
        )


def _filter_significant(passages: Column) -> Column:
    return F.filter(passages, lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL)


def _evidence_score(passages: Column) -> Column:
    """Sum -log(p) over the significant passages, falling back to the top passage if none is significant."""
    total = F.aggregate(
        _filter_significant(passages),
        F.lit(0.0),
        lambda acc, passage: acc - F.log(passage["p_value"]),
    )
    return F.greatest(total, -F.log(F.array_min(passages["p_value"])))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return at most one ``text`` per sampled id, deduplicated by text, with its ``toxic`` label and ``fold``."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return examples.withColumn("fold", F.pmod(F.xxhash64("text"), _FOLDS))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count ``mentions`` and ``uses`` (raw word occurrences) per term and cell, where cell = 2 * fold + label.

    A document adds one mention per distinct word, and one per distinct form of a stem up to ``_MAX_FORMS``.
    Rare insults that share a stem thus become significant after a few examples, while a word that is
    merely repeated within a document does not.
    """

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        def count_per_document(
            codes: np.ndarray, doc_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            pairs, counts = np.unique(
                codes * len(batch) + doc_indices, return_counts=True
            )
            return *np.divmod(pairs, len(batch)), counts

        words = split_words(batch["text"])
        cells = batch["cell"].to_numpy()
        column_names = ["term", "cell", "mentions", "uses"]
        word_hashes, stem_hashes = _hash_terms(words.vocabulary)
        forms, vocab_idx, form_codes = np.unique(
            word_hashes, return_index=True, return_inverse=True
        )
        form_idx, doc_idx, term_freqs = count_per_document(
            form_codes[words.codes], np.repeat(np.arange(len(batch)), words.sizes)
        )
        yield pa.table(
            [forms[form_idx], cells[doc_idx], np.ones_like(term_freqs), term_freqs],
            column_names,
        )
        stems, stem_codes = np.unique(stem_hashes[vocab_idx], return_inverse=True)
        stem_idx, doc_idx, form_counts = count_per_document(
            stem_codes[form_idx], doc_idx
        )
        yield pa.table(
            [
                stems[stem_idx],
                cells[doc_idx],
                np.minimum(form_counts, _MAX_FORMS),
                np.zeros_like(form_counts),
            ],
            column_names,
        )

    tables = (
        table
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
        for table in count_batch(batch[chunk])
    )
    return pre_aggregate(tables, ["term", "cell"])


def _fit_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on all examples."""

    def sum_out_of_fold(measure: str, label: int) -> Column:
        cell = F.col("cell")
        conditions = (
            (cell % 2 == label) & (cell != 2 * fold + label)
            for fold in range(_FOLDS + 1)
        )
        return F.array(
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col(measure))))
                for condition in conditions
            )
        )

    cells_df = examples.select(
        "text", (2 * F.col("fold") + F.col("toxic").cast("long")).alias("cell")
    )
    counts_df = materialize(
        cells_df.mapInArrow(
            _count_terms, "term long, cell long, mentions long, uses long"
        )
    )
    agg_exprs = [
        sum_out_of_fold(name, label).alias(f"{name}_{label}")
        for name in ("mentions", "uses")
        for label in (0, 1)
    ]
    totals = counts_df.agg(*agg_exprs).first()
    toxic_shares = [
        (toxic + 0.5) / (clean + toxic + 1)
        for clean, toxic in zip(totals.mentions_0, totals.mentions_1)
    ]
    log_odds = [
        _term_log_odds(F.col("mentions_0")[i], F.col("mentions_1")[i], share)
        for i, share in enumerate(toxic_shares)
    ]
    terms = (
        counts_df.groupBy("term")
        .agg(*agg_exprs)
        .withColumn("log_odds", F.array(*log_odds))
    )
    max_log_odds = F.array_max("log_odds")
    terms = (
        terms.filter(max_log_odds > 0)
        .orderBy(max_log_odds.desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )

    def to_matrix(name: str) -> np.ndarray:
        return pc.list_flatten(terms[name]).to_numpy().reshape(-1, _FOLDS + 1)

    scores = to_matrix("log_odds")
    clean_oov_rate, toxic_oov_rate = (
        1 - (to_matrix(name) * (scores > 0)).sum(axis=0) / (np.array(totals[name]) + 1)
        for name in ("uses_0", "uses_1")
    )
    gaps = np.minimum(np.log(toxic_oov_rate / clean_oov_rate), -_MIN_GAP_PENALTY)
    return [
        Lexicon(terms["term"].to_numpy(), fold_scores.copy(), float(gap))
        for fold_scores, gap in zip(scores.T, gaps)
    ]


def _term_log_odds(
    clean_count: Column, toxic_count: Column, toxic_share: float
) -> Column:
    """Return a term's smoothed log-odds from its mention counts, or 0 unless it is significantly toxic."""

    def log_likelihood_ratio(count: Column, share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((clean_count + toxic_count) * share))
        ).otherwise(0.0)

    log_odds = F.log(
        (toxic_count / toxic_share + _PRIOR_MENTIONS)
        / (clean_count / (1 - toxic_share) + _PRIOR_MENTIONS)
    )
    is_significant = (
        log_likelihood_ratio(toxic_count, toxic_share)
        + log_likelihood_ratio(clean_count, 1 - toxic_share)
        >= _MIN_LOG_LIKELIHOOD
    )
    return F.when(is_significant & (log_odds > 0), log_odds).otherwise(0.0)


def _fit_null_distribution(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate ``rate`` and ``decay`` by maximum likelihood, smoothed with one pseudo-passage of score 1."""
    score_sum = F.aggregate(
        "passages", F.lit(0.0), lambda acc, passage: acc + passage["log_odds"]
    )
    totals = clean_df.agg(
        *(
            F.zeroifnull(F.sum(measure)) + 1
            for measure in ("n_words", F.size("passages"), score_sum)
        )
    )
    n_words, n_passages, total_score = totals.first()
    return n_passages / n_words, n_passages / total_score


def _fit_logistic_calibration(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. A small L2 penalty keeps them finite for separable classes."""
    if not is_toxic.any():
        return -float(np.log(len(is_toxic) + 100)), 0.0
    design_matrix = np.column_stack([np.ones(len(evidence)), evidence])
    l2_penalty = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * predicted * (1 - predicted)
        ) @ design_matrix + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (is_toxic - predicted) - l2_penalty * weights
        )
    return float(weights[0]), float(weights[1])


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on three quarters of them; the rest are flagged ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )
