from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pytest
import xxhash

from skyledger.llm.corpus import read_corpus_table, read_documents
from skyledger.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    contaminated_documents_query,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [generate_text(size, f"item{size}") for size in (3, 14, 25, 40, 41)]


def make_benchmark_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "item_id long, text string"
    ).selectExpr("*", "1 AS words")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").upper())


@cache
def votes(word: str) -> np.ndarray:
    word_hash = xxhash.xxh64_intdigest(word.encode(), seed=42)
    return np.array([1 if word_hash >> bit & 1 else -1 for bit in range(64)]) * min(
        len(word), 16
    )


def brute_force_best_window(
    words: list[str], item_words: list[str], config: MatchConfig
) -> tuple | None:
    """Find the best match, if any, by comparing every window's SimHash and shingles, without anchors or an index."""

    def build_shingles(tokens: list[str]) -> set[str]:
        return {" ".join(tokens[start : start + 3]) for start in range(len(tokens) - 2)}

    matches = []
    for start in range(max(len(words) - len(item_words), 0) + 1 if words else 0):
        window = words[start : start + len(item_words)]
        distance = int(
            ((sum(map(votes, window)) > 0) != (sum(map(votes, item_words)) > 0)).sum()
        )
        window_shingles = build_shingles(window)
        item_shingles = build_shingles(item_words)
        similarity = len("".join(window_shingles & item_shingles)) / len(
            "".join(window_shingles | item_shingles)
        )
        if distance <= config.radius and similarity >= config.min_similarity:
            matches.append((similarity, start, len(item_words), distance))
    return min(matches, key=lambda match: (-match[0], match[1]), default=None)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(radius=6, min_similarity=0.3, anchors_per_pass=40)],
)
def test_matches_agree_with_brute_force_search(spark, matching):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        BENCHMARK_ITEMS[3][:-20],
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1].upper()} {BENCHMARK_ITEMS[0]}",
    ]
    for n in range(80):
        item = rng.choice(BENCHMARK_ITEMS[1:])
        edited_item = replace_words(
            item, rng.sample(range(len(item.split())), rng.randint(0, 6)), n
        )
        texts.append(
            f"{generate_text(rng.randint(0, 50), n)}\n{edited_item} {generate_text(rng.randint(0, 20), -n - 1)}"
        )
    expected = [
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (
            match := brute_force_best_window(
                tokenize_words(text), tokenize_words(item), matching
            )
        )
    ]
    assert 20 < len(expected) < 70
    matches = find_benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        matching,
    )
    assert_same_rows(
        matches.withColumn("document", matches["document.doc_id"]), expected
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    benchmark = read_corpus_table(spark, sample_dir, "benchmark")
    items = {
        row.item_id: " ".join(tokenize_words(row.text)) for row in benchmark.collect()
    }
    texts = {
        row.doc_id: " ".join(tokenize_words(row.text))
        for row in read_documents(spark, sample_dir).collect()
    }
    expected_item_ids = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in texts.items()
    }
    flags = collect_by_doc_id(contaminated_documents_query(spark, sample_dir))
    assert (
        any(expected_item_ids.values())
        and {doc_id: row.item_ids for doc_id, row in flags.items()} == expected_item_ids
    )
    assert all(
        row.contaminated == bool(row.item_ids) == bool(row.similarity)
        for row in flags.values()
    )


def test_drop_contaminated_handles_long_texts_edge_case_items_and_duplicate_ids(
    spark, like_a_cluster
):
    long_item = generate_text(5000, "long item")
    contaminated = [
        {"doc_id": 1, "text": f"{generate_text(100_000, 1)} {BENCHMARK_ITEMS[2]}"},
        {"doc_id": None, "text": long_item[9000:12_000]},
    ]
    clean = [
        {"doc_id": 1, "text": "two words"},
        *[{"doc_id": None, "text": generate_text(30, 2)}] * 2,
        {"doc_id": 2},
    ]
    benchmark = make_benchmark_df(
        spark,
        [BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[2], long_item, None, "", "two words"],
    )
    assert_same_rows(
        drop_contaminated(
            make_documents_df(spark, contaminated * 2 + clean), benchmark
        ),
        make_documents_df(spark, clean),
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert flag_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS[:1]), make_benchmark_df(spark, [])
    ).collect() == [(0, False, [], 0)]
