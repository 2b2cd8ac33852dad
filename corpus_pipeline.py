"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
preserves its input columns, and the last adds ``epoch``. See the operators' docstrings for how nulls,
empty texts and duplicate rows are handled. Empty input produces empty output.

Submit this file with a data directory and an output directory to run it as a resumable job.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.boilerplate import drop_boilerplate
from skyledger.llm.corpus import count_words, read_corpus_table, read_documents
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.language import LanguageIdentifier, drop_unidentified
from skyledger.llm.mixing import mix
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.session import get_session
from skyledger.sources.scratch import materialize_and_clean_up, scratch_scope
from skyledger.sources.versioned import VersionedTable, publish


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents that clearly match no language."""
    return drop_unidentified(docs, LanguageIdentifier.fit(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in five or more sources and drop documents left empty.

    One copy of a reprinted article is kept.
    """
    return drop_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to source weights of 5, 2, 1, 5, 2, 1..., preserving the total size."""
    return mix(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared scratch directory. Only the final output is retained.
    """
    *cleaning_stages, mixing_stage = (stage for _, stage in STAGES)

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for stage in cleaning_stages:
            docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        return mixing_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(spark, run_stages)


def run_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write each stage's output to ``output_dir/<stage>`` and return ``documents`` followed by all stage outputs.

    An interrupted job resumes from the first incomplete stage, so use a new output directory for
    different input.
    """
    docs = read_documents(spark, data_dir)
    resuming = True
    outputs = {"documents": docs}
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        resuming = resuming and bool(table.versions())
        if not resuming:
            with scratch_scope(spark):
                table.write(stage(spark, docs, data_dir))
        docs = outputs[name] = spark.read.parquet(table.folder(table.versions()[-1]))
    return outputs


def summarize_funnel(outputs: dict[str, DataFrame]) -> DataFrame:
    """Count the remaining ``documents`` and ``words`` per ``source`` and ``step`` to show where text is dropped."""

    def summarize_stage(step: int, name: str) -> DataFrame:
        agg_exprs = (
            F.count("*").alias("documents"),
            F.sum(count_words(F.col("text"))).alias("words"),
        )
        totals_df = outputs[name].groupBy("source").agg(*agg_exprs)
        return totals_df.select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "*"
        )

    return reduce(
        DataFrame.union,
        (summarize_stage(step, name) for step, name in enumerate(outputs)),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and publish the ``funnel`` summary alongside the stage outputs."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="where each stage's output is kept; finished stages are not run again",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    publish(
        summarize_funnel(run_pipeline(spark, args.data_dir, args.output_dir)),
        f"{args.output_dir}/funnel",
    )


if __name__ == "__main__":
    main()
