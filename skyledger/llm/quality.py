"""Line-level quality filtering: remove low-quality lines, then reject documents that lose too much text.

All rules are native per-row expressions, so the corpus is read once and never shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    WHITE_SPACE,
    WORD_PATTERN,
    with_pushdown_barrier,
    let,
    index_range,
    read_documents,
    text_or_empty,
)

# Phrases that mark a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = " [|>»›•·] "
_SENTENCE_END_PATTERN = '[.!?…:;。！？؟।]["\'”’»)\\]]*$|["”»]$'
_REPEATED_PUNCTUATION_PATTERN = "[!?]{2,}"
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LineRules:
    """Thresholds for rejecting a line, and the maximum fraction of its text that a document may lose.

    A line has a high density of a pattern if it has at least two matches, and at least one per
    ``characters_per_mark`` characters. Only lines of up to ``max_notice_characters`` can be boilerplate.
    """

    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_characters: int = 200
    characters_per_mark: int = 25
    max_lost_share: float = 0.4

    def failure(self, line: Column) -> Column:
        """Return the name of the first rule a trimmed line violates, or null. Blank lines always pass."""

        def has_high_density(pattern: str) -> Column:
            threshold = F.greatest(F.length(line) / self.characters_per_mark, F.lit(2))
            return F.regexp_count(line, F.lit(pattern)) >= threshold

        boilerplate_pattern = f"(?iu){'|'.join(map(re.escape, self.phrases)) or '(?!)'}"
        return (
            F.when(line == "", F.lit(None).cast("string"))
            .when(has_high_density(_MENU_SEPARATOR_PATTERN), "navigation")
            .when(
                (F.length(line) <= self.max_notice_characters)
                & line.rlike(boilerplate_pattern),
                "boilerplate",
            )
            .when(has_high_density(_SYMBOL_PATTERN), "symbols")
            .when(
                ~F.right(line, F.lit(4)).rlike(_SENTENCE_END_PATTERN)
                | has_high_density(_REPEATED_PUNCTUATION_PATTERN),
                "punctuation",
            )
        )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once."""
    starts = index_range(F.size(words) - _REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return ngram["window"].eqNullSafe(prev_ngram) | ngram["window"].eqNullSafe(
                next_ngram
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        gaps = F.transform(
            duplicate_starts,
            lambda start, index: start - F.get(duplicate_starts, index - 1),
        )
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WINDOW))
        )

    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        ),
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the quality metrics of the full text, the cleaned text and the filter decision for each input row.

    * ``n_words``, their ``word_chars``, ``n_symbols``, ``n_dup_lines`` that duplicate an earlier line, and
      ``n_repeat_words`` covered by 5-grams that occur more than once.
    * ``base_failed``: the text has fewer than 10 words, or over 20% of them are in repeated 5-grams.
    * ``kept``: ``base_failed`` is false and ``lost_share``, the fraction of characters in failed lines, is at
      most ``rules.max_lost_share``.
    * ``n_removed_lines``, the ``broken_rules`` sorted by name, and the ``clean_text`` without the failed lines.

    A null text is treated as empty; it has no words and is not kept.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    failures = F.col("failures")
    words_and_lines = with_pushdown_barrier(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.split(text, "\n"),
    )
    tokenized = documents.select("doc_id", text_or_empty().alias("text")).select(
        "*", words_and_lines
    )
    nonblank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(
            nonblank_lines,
            lambda nonblank: F.size(nonblank) - F.size(F.array_distinct(nonblank)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    trimmed_lines = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    metrics = {name: count.cast("long") for name, count in counts.items()}
    line_failures = F.transform(trimmed_lines, lambda line: rules.failure(line))
    with_metrics = tokenized.select(
        "doc_id", lines, with_pushdown_barrier(**metrics, failures=line_failures)
    )

    valid_lines = F.filter(lines, lambda _, index: failures[index].isNull())
    retained_fraction = F.try_divide(
        F.length(F.array_join(valid_lines, "")), F.length(F.array_join(lines, ""))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    cleaned = with_metrics.withColumns(
        {
            "base_failed": (F.col("n_words") < _MIN_WORDS) | is_repetitive,
            "lost_share": F.coalesce(1 - retained_fraction, F.lit(0.0)),
            "n_removed_lines": F.size(F.array_compact(failures)).cast("long"),
            "broken_rules": F.sort_array(F.array_distinct(F.array_compact(failures))),
            "clean_text": F.array_join(valid_lines, "\n"),
        }
    )
    is_kept = (
        ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    ).alias("kept")
    detail_columns = ("lost_share", "n_removed_lines", "broken_rules", "clean_text")
    return cleaned.select("doc_id", *counts, "base_failed", is_kept, *detail_columns)


def quality_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's quality metrics, cleaned text and filter decision under the default rules."""
    return clean_lines(read_documents(spark, data_dir))
