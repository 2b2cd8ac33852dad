from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import allocate_samples, mix, source_mix_query
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import tuples


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    """Cap each source's target at three times its size, redistributing the excess until none exceeds its cap."""
    capped: dict = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_matches_cyclic_weights(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    for source, target in compute_expected_targets(sizes, weights).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


@pytest.fixture(scope="module")
def documents(spark):
    """Build a skewed corpus: one hot source, several that hit their caps in turn, one with no words, and a null one."""
    rng = random.Random(2)
    sources = (
        ["hot"] * 400
        + ["B"] * 3
        + ["a"] * 30
        + [""] * 60
        + ["\U0001f600"] * 25
        + ["Ａ"] * 9
        + [None] * 70
    )
    rows = [
        {"source": source, "text": generate_text(rng.randint(1, 60), n)}
        for n, source in enumerate(sources)
    ]
    duplicates = [{"doc_id": None, "source": "hot", "text": "same row"}] * 2
    rows += [{"source": "wordless"}, {"source": "hot", "text": "x" * 10**6}]
    return make_documents_df(spark, [*rows, *duplicates, *EDGE_CASE_TEXTS])


@pytest.fixture(scope="module")
def allotted(documents) -> list:
    return allocate_samples(documents).collect()


def test_allocation_meets_capped_and_redistributed_targets(documents, allotted):
    assert len(allotted) == documents.count()
    assert_matches_cyclic_weights(allotted)
    assert {row.copies for row in allotted} == {0, 1, 2, 3}


def test_mix_matches_allocation_regardless_of_partitioning(
    like_a_cluster, documents, allotted
):
    mixed_df = mix(documents.repartition(5))
    assert mixed_df.columns == [*documents.columns, "epoch"]
    expected = [(row.doc_id, epoch) for row in allotted for epoch in range(row.copies)]
    assert tuples(mixed_df.select("doc_id", "epoch")) == tuples(expected)


def test_sample_corpus_mix_matches_weights(spark, sample_dir):
    assert_matches_cyclic_weights(source_mix_query(spark, sample_dir).collect())


def test_samples_documents_in_proportion_to_quality(spark):
    documents = make_documents_df(
        spark,
        [
            {"source": "a" if n < 18_000 else "unlisted", "text": "w"}
            for n in range(20_000)
        ],
    )
    quality = F.lit([4.0, 1.0, None, float("nan")])[(F.col("doc_id") % 4).cast("int")]
    weights = spark.createDataFrame(
        [("a", 2), ("absent", 1)], "source string, weight int"
    )
    sampled_rows = (
        allocate_samples(documents, weights, share=0.05, quality=quality)
        .filter("copies > 0")
        .collect()
    )
    counts = Counter(row.doc_id % 4 for row in sampled_rows)
    assert len(sampled_rows) == 1000 and {row.source for row in sampled_rows} == {"a"}
    assert 3 < counts[0] / counts[1] < 4.6 and counts[2] + counts[3] < 5


def test_empty_input_returns_no_rows(spark):
    assert allocate_samples(make_documents_df(spark, [])).count() == 0
