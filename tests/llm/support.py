"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.definitions import get_sql_definition

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally and that may also appear in a caller's table.
CONFLICTING_COLUMNS = (
    "_document count document draw failures guess kept key line lines new place places plan root row scan score "
    "signature site size toxic training words"
).split()
# Null, empty and blank texts, unusual whitespace, and letters that only Unicode rules would lowercase.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE\x0b",
    "a b c\x1cd\r\n",
    "Éa éa ß \U0001f600",
    "12 + 34",
]


def generate_words(
    count: int, seed: object, letters: str = "abcdefghiklmnoprstuv"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed)) + "."


def replace_words(text: str, positions: Iterable[int], seed: object) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split()
    for position in positions:
        (words[position],) = generate_words(1, (seed, position))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[dict | str | None]
) -> DataFrame:
    """Build a documents DataFrame from texts or dicts, adding `CONFLICTING_COLUMNS` to expose name collisions.

    Rows without a `doc_id` get their zero-based index as the ID.
    """
    records = [
        {"doc_id": n, **(row if isinstance(row, dict) else {"text": row})}
        for n, row in enumerate(rows)
    ]
    documents = spark.createDataFrame(
        pa.Table.from_pylist(records, _ARROW_SCHEMA), DOCUMENT_SCHEMA
    )
    return documents.coalesce(3).withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMNS}
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named SQL definition in DuckDB against the given tables."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.drop(*CONFLICTING_COLUMNS).toArrow())
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
