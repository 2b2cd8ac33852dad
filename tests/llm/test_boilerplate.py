from __future__ import annotations

from pyspark.sql import functions as F

from skyledger.llm.boilerplate import (
    drop_boilerplate,
    strip_boilerplate,
    stripped_documents_query,
    find_boilerplate_lines,
)
from skyledger.llm.corpus import read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, values


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "stripped_documents", documents=read_documents(spark, sample_dir)
    )
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(stripped_documents_query(spark, sample_dir), expected)


def test_detects_boilerplate_by_distinct_site_count_not_frequency(
    spark, like_a_cluster
):
    rows = [
        {"source": site, "text": f" On five.\r\n\nOwn {site}.\nOn five."}
        for site in ("a", "b", "c", "", None)
    ]
    rows += [{"source": site, "text": "On four."} for site in "abcd" * 3] + [
        {"source": "a", "text": "Footer."}
    ] * 50
    rows += [*EDGE_CASE_TEXTS, {"source": "a", "text": "On five.\nKept.\n" * 50_000}]
    documents = make_documents_df(spark, rows)
    stripped_df = strip_boilerplate(documents)
    assert_same_rows(
        stripped_df, run_reference_sql("stripped_documents", documents=documents)
    )
    assert stripped_df.filter("doc_id = 0").first() == (0, "\nOwn a.", 4, 2)


def test_uses_exact_site_counts_near_threshold(spark):
    lines = spark.range(1, 1200).select(
        F.col("id").alias("line"), F.explode(F.sequence(F.lit(1), "id")).alias("n")
    )
    lines = lines.withColumn("site", F.xxhash64("line", "n"))
    estimates = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 8)).alias("sites")
    )
    assert estimates.filter("(sites >= 600) != (line >= 600)").count() > 0
    assert sorted(
        values(find_boilerplate_lines(lines, min_sites=600, sketch_bits=8), "line")
    ) == list(range(600, 1200))


def test_drop_boilerplate_updates_lengths_and_removes_emptied_documents(spark):
    changed = [
        {"doc_id": doc_id, "source": "a", "text": "Menu\nStory", "n_chars": 10}
        for doc_id in (1, 1, None)
    ]
    unchanged = [
        {"doc_id": 1, "text": "Other\ntext", "n_chars": 99},
        {"doc_id": 3},
        {"doc_id": 4, "text": ""},
    ]
    boilerplate_only = {"doc_id": 2, "source": "b", "text": "Menu\n "}
    cleaned_df = drop_boilerplate(
        make_documents_df(spark, [*changed, *unchanged, boilerplate_only]), min_sites=2
    )
    expected = make_documents_df(
        spark, [row | {"text": "Story", "n_chars": 5} for row in changed] + unchanged
    )
    assert cleaned_df.dtypes == expected.dtypes
    assert_same_rows(cleaned_df, expected)


def test_keeps_one_copy_of_syndicated_article_and_drops_short_notices(
    spark, like_a_cluster
):
    article = f"{generate_text(80, 1)}\n\n{generate_text(80, 2)}"
    null_id_article = generate_text(160, 3)
    unique_text = generate_text(160, 4)
    rows = [
        {"doc_id": doc_id, "source": site, "text": article}
        for doc_id, site in zip((9, 7, None, 8), "abcd")
    ]
    rows += [{"doc_id": None, "source": site, "text": null_id_article} for site in "ab"]
    rows += [
        {"doc_id": 20 + n, "source": site, "text": "Page not found."}
        for n, site in enumerate("abcd")
    ]
    documents = make_documents_df(
        spark,
        [*rows, {"doc_id": 1, "source": "a", "text": f"{unique_text}\n{article}"}],
    )
    cleaned_df = drop_boilerplate(documents, min_sites=2).select("doc_id", "text")
    assert_same_rows(
        cleaned_df,
        [
            (1, f"{unique_text}\n"),
            (7, article),
            (None, null_id_article),
            (None, null_id_article),
        ],
    )
    assert values(
        drop_boilerplate(documents, min_sites=2, min_article_bytes=None), "doc_id"
    ) == [1]


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(make_documents_df(spark, [])).count() == 0
