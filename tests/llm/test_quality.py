from __future__ import annotations

import random

from skyledger.llm.corpus import read_corpus_table, read_documents
from skyledger.llm.quality import clean_lines, quality_verdicts_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    run_reference_sql,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows

# Synthetic web page lines, mapped to the rule each one violates.
BOILERPLATE_LINES = {
    "Home | News | Contact us.": "navigation",
    "Start > Weather > Today": "navigation",
    "This site USES COOKIES.": "boilerplate",
    "Buy $$$ now ### cheap.": "symbols",
    "Read more": "punctuation",
    "WIN!! A!! PRIZE!!": "punctuation",
}


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "#\t"], k=size))
        for size in range(80)
    ]
    long_text = generate_text(40_000, 1)
    boundary_text = f"a b c d e {generate_text(40, 2)} a b c d e"
    documents = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            f"{long_text} {long_text[:500]}",
            "x " * 30_000,
            boundary_text,
        ],
    )
    expected = run_reference_sql("text_measures", documents=documents)
    assert_same_rows(clean_lines(documents).select(*expected.column_names), expected)


def test_removes_only_lines_that_violate_a_rule(spark):
    valid_lines = [
        generate_text(30, 1),
        "",
        f"  “{generate_text(20, 2)}”\r",
        f"{generate_text(60, 3)} It costs $5 & the privacy policy says so.",
    ]
    rows = collect_by_doc_id(
        clean_lines(
            make_documents_df(
                spark,
                [
                    "\n".join([valid_lines[0], line, *valid_lines[1:]])
                    for line in BOILERPLATE_LINES
                ],
            )
        )
    )
    for doc_id, rule in enumerate(BOILERPLATE_LINES.values()):
        row = rows[doc_id]
        assert (row.kept, row.n_removed_lines, row.broken_rules, row.clean_text) == (
            True,
            1,
            [rule],
            "\n".join(valid_lines),
        )


def test_rejects_documents_that_lose_too_much_text_or_fail_base_filters(spark):
    texts = [
        f"{generate_text(20, 1)}\n{generate_text(30, 2)[:-1]}",
        "Too short.",
        f"{generate_text(20, 3)}\n" * 2,
        None,
    ]
    rows = collect_by_doc_id(clean_lines(make_documents_df(spark, texts)))
    assert [(rows[n].base_failed, rows[n].kept) for n in range(4)] == [
        (False, False),
        *[(True, False)] * 3,
    ]
    assert rows[0].lost_share > 0.5 and (rows[3].lost_share, rows[3].clean_text) == (
        0,
        "",
    )


def test_verdicts_match_sample_labels(spark, sample_dir):
    verdicts = quality_verdicts_query(spark, sample_dir)
    expected = run_reference_sql(
        "text_measures", documents=read_documents(spark, sample_dir)
    )
    assert_same_rows(verdicts.select(*expected.column_names), expected)
    labelled_df = verdicts.filter("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.1


def test_handles_empty_input_and_duplicate_rows(spark):
    assert clean_lines(make_documents_df(spark, [])).count() == 0
    first, second = clean_lines(
        make_documents_df(spark, [{"doc_id": None, "text": generate_text(20, 1)}] * 2)
    ).collect()
    assert first == second and first.kept
