"""Corpus table readers and column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.tables import repartition_if_small, table_path

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Broadcast id lists up to this length (32 MB) to avoid shuffling the texts.
MAX_BROADCAST_IDS = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``labels``, ``benchmark`` or ``conversations``, from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``, with enough partitions to use every core."""
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to ``fold`` out of ``num_folds`` deterministic folds; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project the columns through a generator, so predicate pushdown cannot inline their expressions into a later filter."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
