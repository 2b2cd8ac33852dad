"""Remove boilerplate lines that appear on many different sites, such as banners, licences and share buttons.

Lines are judged by their number of distinct sites, not their frequency, so a line repeated within a
single site is kept. A HyperLogLog sketch per line estimates the distinct site count in bounded memory
and is partially aggregated before the shuffle, so very common lines do not cause skew. Exact counts
are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    WHITE_SPACE,
    WORD_PATTERN,
    let,
    index_range,
    read_documents,
    row_key,
    unique_column_name,
)
from skyledger.sources.scratch import materialize_and_clean_up, materialize

MIN_SITES = 5
SKETCH_BITS = 12
# About 80 words. A shorter text that appears in full on many sites is treated as a notice, not an article.
MIN_ARTICLE_BYTES = 500
_STANDARD_ERRORS = 6


def explode_lines(documents: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line.

    Columns: the ``document`` key, the document size in ``bytes``, the line index ``place``, and hashed ``line`` and ``site``.
    """
    trimmed_line = F.btrim(F.col("line"), F.lit(WHITE_SPACE))
    text_bytes = F.octet_length("text").alias("bytes")
    keyed = documents.select(
        row_key().alias("document"),
        text_bytes,
        F.xxhash64(site_col).alias("site"),
        "text",
    )
    lines = keyed.select(
        "document",
        "bytes",
        "site",
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    return lines.filter(trimmed_line != "").withColumn("line", F.xxhash64(trimmed_line))


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the ``line`` hashes from ``explode_lines`` that appear on at least ``min_sites`` sites.

    Estimates within six standard errors of the threshold, or within one site, are verified with an exact count.
    """
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    estimates = materialize(
        lines.groupBy("line")
        .agg(approx_sites)
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    borderline_lines = lines.join(
        estimates.filter(~is_above_margin), "line", "left_semi"
    )
    exact_counts = borderline_lines.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        estimates.filter(is_above_margin)
        .union(exact_counts.filter(F.col("sites") >= min_sites))
        .select("line")
    )


def _exempt_first_copies(removals: DataFrame, lines: DataFrame) -> DataFrame:
    """Exclude from ``removals`` the lowest-id copy of each text in ``lines`` that would lose all its lines."""
    line_counts = lines.groupBy("document").agg(F.count("*").alias("lines"))
    fully_removed = removals.join(line_counts, ["document", "lines"], "left_semi")
    first_copies = fully_removed.groupBy("document.text_hash").agg(
        F.min("document.doc_id").alias("doc_id")
    )
    return removals.join(
        first_copies.select(F.struct("doc_id", "text_hash").alias("document")),
        "document",
        "left_anti",
    )


def _with_lines_to_remove(
    documents: DataFrame,
    site_col: str,
    min_sites: int,
    min_article_bytes: int | None = None,
) -> tuple[DataFrame, str]:
    """Add a column of line indices to remove (null if none), and return the DataFrame and that column's name."""

    def compute_removals() -> DataFrame:
        lines = materialize(explode_lines(documents, site_col))
        boilerplate = lines.join(
            materialize(find_boilerplate_lines(lines, min_sites)), "line", "left_semi"
        )
        removals = boilerplate.groupBy("document").agg(
            F.collect_set("place").alias("places"), F.count("*").alias("lines")
        )
        if min_article_bytes is not None:
            removals = _exempt_first_copies(
                materialize(removals), lines.filter(F.col("bytes") >= min_article_bytes)
            )
        return removals.drop("lines")

    key_col = unique_column_name(documents, "document")
    indices_col = unique_column_name(documents, "places")
    removals = materialize_and_clean_up(documents.sparkSession, compute_removals).toDF(
        key_col, indices_col
    )
    return (
        documents.join(removals, row_key() == F.col(key_col), "left").drop(key_col),
        indices_col,
    )


def _remove_lines(indices: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(lines)), indices), lambda i: lines[i]
        )

    return F.when(indices.isNull(), F.col("text")).otherwise(
        F.array_join(let(F.split("text", "\n"), filter_lines), "\n")
    )


def strip_boilerplate(
    documents: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES
) -> DataFrame:
    """Return ``doc_id``, the ``text`` without boilerplate lines, ``n_lines`` and ``n_removed`` for each input row.

    Lines are split on line feeds and trimmed before comparison. Blank lines are always kept. A null text
    stays null and has zero lines. Null sites count as one site, and duplicate rows do not add to the site count.
    """
    annotated, indices_col = _with_lines_to_remove(
        documents.select("doc_id", "text", F.col(site_col).alias("site")),
        "site",
        min_sites,
    )
    return annotated.select(
        "doc_id",
        _remove_lines(F.col(indices_col)).alias("text"),
        F.zeroifnull(F.array_size(F.split("text", "\n"))).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(indices_col)).cast("long").alias("n_removed"),
    )


def drop_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    min_article_bytes: int | None = MIN_ARTICLE_BYTES,
) -> DataFrame:
    """Remove boilerplate lines as in ``strip_boilerplate``, and drop documents that have no words left as a result.

    This alone would remove every copy of a widely syndicated article. So if a text of at least
    ``min_article_bytes`` would lose every line, the copy with the lowest id is kept intact, along with
    its duplicate rows; null ids sort last. Pass ``None`` to disable this exemption.

    ``n_chars``, if present, is recomputed for modified texts. All other columns are unchanged.
    """
    annotated, indices_col = _with_lines_to_remove(
        documents, site_col, min_sites, min_article_bytes
    )
    is_unchanged = F.col(indices_col).isNull()
    stripped = annotated.withColumn("text", _remove_lines(F.col(indices_col))).filter(
        is_unchanged | F.col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        stripped = stripped.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return stripped.drop(indices_col)


def stripped_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the lines that appear in five or more sources removed."""
    return strip_boilerplate(read_documents(spark, data_dir))
