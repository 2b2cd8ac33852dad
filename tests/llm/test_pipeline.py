from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.sources.scratch import materialize, get_scratch_root
from skyledger.sources.versioned import read_published
from tests.llm.support import make_documents_df, replace_words, generate_words
from tests.support import assert_same_rows, values


def generate_language_text(lang: str, count: int, seed: object) -> str:
    """Generate text in a synthetic language with a 300-word vocabulary."""
    return (
        " ".join(random.Random(str(seed)).choices(generate_words(300, lang), k=count))
        + "."
    )


def write_input_tables(spark, data_dir, documents, benchmark_item: str) -> str:
    documents.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    banners = {
        lang: generate_language_text(lang, 12, "banner") for lang in ("aa", "bb")
    }
    benchmark_item = generate_language_text("aa", 30, "item")
    clean_rows = [
        {"lang": lang, "text": generate_language_text(lang, 200, n)}
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    bad_texts = [
        None,
        "12345",
        banners["aa"],
        clean_rows[0]["text"],
        replace_words(clean_rows[2]["text"], [9], 0),
    ]
    bad_texts.append(f"{generate_language_text('aa', 90, 'lead')} {benchmark_item}")
    rows = [
        row
        | {
            "text": f"{banners[row['lang']]}\n{row['text']}",
            "source": f"site{n // 2 % 6}",
        }
        for n, row in enumerate(clean_rows)
    ]
    docs = make_documents_df(spark, [*rows, *bad_texts])
    columns = docs.columns
    data_dir = write_input_tables(spark, tmp_path, docs, benchmark_item)

    remaining_ids = set(range(46))
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {42}, {43, 44}, {45}]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids -= removed_ids
        assert docs.columns == columns and sorted(values(docs, "doc_id")) == sorted(
            remaining_ids
        )
    assert sorted(values(docs, "text")) == sorted(row["text"] for row in clean_rows)

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    for source, count in mixed_df.groupBy("source").count().collect():
        assert abs(count - 40 * (5, 2, 1)[int(source[-1]) % 3] / 16) <= 0.5


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents = make_documents_df(spark, [])
    mixed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, documents, "a made up item")
    )
    assert mixed_df.columns == [*documents.columns, "epoch"] and mixed_df.count() == 0


def make_drop_document_stage(doc_id: int):
    return lambda spark, docs, data_dir: docs.filter(F.col("doc_id") != doc_id)


def failing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped").cast("string"))


def test_run_cleans_up_intermediate_outputs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"without_{n}", make_drop_document_stage(n)) for n in range(3)],
    )
    scratch_root = Path(get_scratch_root(spark))
    existing_paths = set(scratch_root.iterdir())
    result_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            spark, tmp_path, make_documents_df(spark, list("abcd")), "an item"
        ),
    )
    assert values(result_df, "text") == ["d"]
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rows = [
        {"source": source, "text": text}
        for source, text in [("a", "x"), ("a", "x y"), (None, None), ("a", "z")]
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        make_documents_df(spark, rows).withColumn("version", F.lit("own")),
        "an item",
    )
    args = [data_dir, f"{tmp_path}/out"]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_document_stage(0)), ("second", failing)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing), ("second", make_drop_document_stage(2))],
    )
    corpus_pipeline.main(args)

    result_df = corpus_pipeline.run_pipeline(spark, *args)["second"]
    assert_same_rows(result_df.select("doc_id", "version"), [(1, "own"), (3, "own")])
    expected = [
        (0, "documents", "a", 3, 4),
        (0, "documents", None, 1, 0),
        (1, "first", "a", 2, 3),
    ]
    expected += [(1, "first", None, 1, 0), (2, "second", "a", 2, 3)]
    assert_same_rows(read_published(spark, f"{tmp_path}/out/funnel"), expected)
