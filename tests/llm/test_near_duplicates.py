from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import near_duplicates
from skyledger.llm.components import connected_components
from skyledger.llm.corpus import read_documents
from skyledger.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_groups_query,
)
from skyledger.llm.shingles import SimilarityConfig
from skyledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    replace_words,
    generate_words,
    generate_text,
)
from tests.support import assert_same_rows, tuples


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus of near-duplicate edge cases.

    It has variants above and below the similarity threshold, a transitive chain of edits, documents that share
    a passage, a pair exactly at the threshold and a pair of very long documents.
    """
    rng = random.Random(1)
    base_text = generate_text(100, "base")
    long_text = generate_text(60_000, "long")
    variants = [
        replace_words(base_text, rng.sample(range(100), rng.randint(0, 9)), n)
        for n in range(120)
    ]
    chain = [generate_text(100, "chain")]
    for step in range(20):
        chain.append(
            replace_words(chain[-1], rng.sample(range(100), 4), ("chain", step))
        )
    shared_passage_texts = [
        f"{generate_text(70, 'passage')} {generate_text(rng.randint(4, 40), n)}"
        for n in range(60)
    ]
    boundary_words = generate_words(11, "tie")
    boundary_texts = [
        " ".join(boundary_words),
        " ".join(boundary_words[:9]),
        " ".join(boundary_words[3:]),
    ]
    texts = [
        *variants,
        *chain,
        *shared_passage_texts,
        *boundary_texts,
        *EDGE_CASE_TEXTS * 2,
        *[base_text.upper()] * 40,
        long_text,
        replace_words(long_text, [59_999], 0),
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs_reference_with_small_blocks(spark, like_a_cluster):
    documents = make_documents_df(spark, make_near_duplicate_corpus())
    groups = near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=2), block_documents=8
    )
    assert_same_rows(
        groups, run_reference_sql("near_duplicate_groups", documents=documents)
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "near_duplicate_groups", documents=read_documents(spark, sample_dir)
    )
    assert_same_rows(near_duplicate_groups_query(spark, sample_dir), expected)


def test_drop_near_duplicates_keeps_one_per_group_and_preserves_columns(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (5, text),
        (5, text),
        (7, replace_words(text, [50], 0)),
        (8, other_text),
        (8, "same id"),
        (None, other_text),
        (9, None),
    ]
    rows += [(10, replace_words(other_text, range(0, 200, 20), 0)), (11, ""), (12, "")]
    documents = make_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    documents = documents.select(*reversed(documents.columns))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_preserves_rows_with_null_ids_duplicate_ids_or_missing_text(
    spark, like_a_cluster
):
    text_a = generate_text(200, 1)
    text_b = generate_text(200, 2)
    rows = [
        (1, text_a),
        (2, replace_words(text_a, [9], 0)),
        (2, replace_words(text_a, [9], 0)),
        (2, replace_words(text_b, [9], 0)),
        (2, None),
    ]
    rows += [(3, text_b), (None, text_a), (4, None), (5, "")]
    groups = near_duplicate_groups(
        make_documents_df(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        )
    )
    expected = [
        (1, 1, True),
        *[(2, 1, False)] * 4,
        (3, 1, False),
        (None, None, True),
        (4, 4, True),
        (5, 5, True),
    ]
    assert_same_rows(groups.drop("n_shingles"), expected)


def test_deduplicates_buckets_with_identical_members(spark):
    identical_keys_df = spark.range(2).selectExpr(
        "id AS doc_id", "40L AS typicality", "sequence(1L, 20L) AS keys"
    )
    assert tuples(
        near_duplicates._explode_buckets(identical_keys_df).select("doc_id", "buckets")
    ) == [(0, 190), (1, 190)]


def test_candidate_stars_match_brute_force_over_key_pairs(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [
        (
            n % 37,
            [100 * (n // 4) + key for key in rng.sample(range(12), 8)] + [-1 - n % 3],
        )
        for n in range(40)
    ]
    rows += [rows[0], (50, [-1, 9999]), (51, [])]
    key_counts = Counter(key for _, keys in rows for key in keys)
    typicality = Counter()
    keys_by_doc_id = defaultdict(set)
    for doc_id, keys in rows:
        typicality[doc_id] += sum(
            key_counts[key] for key in keys if key_counts[key] > 1
        )
        keys_by_doc_id[doc_id].update(keys)
    buckets = defaultdict(list)
    for doc_id, keys in keys_by_doc_id.items():
        for pair in combinations(sorted(keys), 2):
            buckets[pair].append((typicality[doc_id], doc_id))
    edge_counts = Counter(
        (max(bucket)[1], doc_id)
        for bucket in buckets.values()
        if len(bucket) > 1
        for _, doc_id in bucket
    )
    stars = near_duplicates._build_candidate_stars(
        spark.createDataFrame(rows, "doc_id long, keys array<long>")
    )
    assert_same_rows(stars, [(*pair, count) for pair, count in edge_counts.items()])


def test_leader_verification_scans_texts_once_and_reuses_exchange(
    spark, like_a_cluster
):
    text = generate_text(200, 1)
    texts = materialize(
        make_documents_df(
            spark, [text, replace_words(text, [9], 0), generate_text(200, 2)]
        ).select("doc_id", "text")
    )
    stars = spark.createDataFrame(
        [(0, 0, 9), (0, 1, 8), (0, 2, 1)], "leader long, doc_id long, buckets long"
    )
    verified_df = near_duplicates._verify_against_leaders(
        stars, texts, SimilarityConfig()
    )
    assert verified_df.collect() == [(1, 0)]
    final_plan = (
        verified_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_connected_components_handles_long_chain_and_hub(spark):
    edges = (
        [(n, n + 1) for n in range(64)]
        + [(999, n) for n in range(100, 200)]
        + [(500, 500), (1, 0)]
    )
    roots = connected_components(spark.createDataFrame(edges, "one long, other long"))
    assert tuples(roots) == tuples(
        [(n, 0) for n in range(1, 65)] + [(n, 100) for n in [*range(101, 200), 999]]
    )


def test_signature_key_collision_rate_matches_independent_hashes():
    config = SimilarityConfig(shingle_words=1)
    paired_texts = [
        " ".join(generate_words(100, n)[start : start + 90])
        for n in range(1500)
        for start in (0, 10)
    ]
    keys = np.array(config.signatures(pa.array(paired_texts)).field("keys").to_pylist())
    collision_counts = (keys[0::2] == keys[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.03)
    assert collision_counts.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.15)
    assert collision_counts.min() >= 2 and config.miss_probability(0.8) < 1e-5
