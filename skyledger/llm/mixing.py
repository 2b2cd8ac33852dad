"""Mix sources to target weights using native Spark expressions.

Each source is repeated for as many full epochs as its target allows. The remainder is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): every document gets an exponential
sampling key divided by its quality, and the lowest keys are selected until the word target is met.

Running totals are computed over range partitions, so one source may hold most of the corpus and there may
be any number of sources. The sampling plan is one cutoff key per source; applying it shuffles no text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    count_words,
    index_range,
    read_documents,
    unique_column_name,
)
from skyledger.operators.joins import broadcast_if_small, join_aggregate
from skyledger.operators.ordering import with_row_number, with_running_totals
from skyledger.sources.scratch import materialize_and_clean_up, materialize

WEIGHT_CYCLE = (5, 2, 1)
MAX_EPOCHS = 3
_MIN_QUALITY = 1e-3
_MAX_BROADCAST_SOURCES = 500_000


def prose_quality(text: Column) -> Column:
    """Return a weight of at most 1 that falls steeply with the ratio of digits and symbols; null for null or empty text."""
    noise_ratio = F.try_divide(
        F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s.,']")), F.length(text)
    )
    return F.pow(1 - noise_ratio, 8)


def _source_key() -> Column:
    """Return a compact, null-safe join key for ``source``, so null is treated as a source of its own."""
    return F.coalesce(F.unhex(F.md5(F.col("source").cast("binary"))), F.lit(b""))


def _sampling_key(size: Column, quality: Column | None, seed: int) -> Column:
    """Return the exponential sampling key. A null, NaN or non-positive quality is treated as ``_MIN_QUALITY``."""
    quality = (
        prose_quality(F.col("text")) if quality is None else quality.cast("double")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 11) + 1
    ) / float(1 << 53)
    return -F.log(uniform) / F.greatest(
        F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY)
    )


def _build_sampling_inputs(
    documents: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Project each document to the columns needed for sampling."""
    size = count_words(F.col("text"))
    sampling_key = _sampling_key(size, quality, seed)
    return documents.select(
        "doc_id",
        "source",
        _source_key().alias("key"),
        size.alias("size"),
        sampling_key.alias("draw"),
    )


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key().alias("key")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "key", "left").fillna(0.0, "weight")
    ranked = with_row_number(sources, [F.asc_nulls_last("source")], "rank")
    weight_cycle = F.lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_cycle[((F.col("rank") - 1) % len(weights)).cast("int")]
    ).drop("rank")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, capping each source and redistributing the excess (water-filling).

    Each source gets ``min(cap, level * weight)``, and sources reach their caps in order of ``cap / weight``.
    Assuming that exactly the sources before a given one are capped yields a lower bound on the level.
    The largest of these bounds is the true level, so no iteration is needed.
    """
    cap = F.col("cap")
    weight = F.greatest("weight", F.lit(0.0))
    sources = sources.withColumn("cap", max_epochs * F.col("source_size"))
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(weight))
    ).first()
    running_totals = with_running_totals(
        sources.filter(weight > 0), [cap / weight, "key"], caps="cap", weights="weight"
    )
    remaining_words = share * total_words - (F.col("caps") - cap)
    remaining_weight = F.greatest(total_weight - F.col("weights"), F.lit(0.0)) + weight
    (level,) = running_totals.agg(
        F.zeroifnull(F.max(remaining_words / remaining_weight))
    ).first()
    return sources.withColumn("target", F.least(cap.cast("double"), level * weight))


def _build_sampling_plan(
    sampling_inputs: DataFrame,
    weights: Sequence[float] | DataFrame,
    share: float,
    max_epochs: int,
) -> DataFrame:
    """Return ``source_size``, ``target``, full ``epochs`` and the partial epoch's cutoff ``last_draw`` per source ``key``."""
    sources = materialize(
        sampling_inputs.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_targets(_with_source_weights(sources, weights), share, max_epochs)
    sources = with_running_totals(sources, ["key"], source_end="source_size")
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int")
    sources = sources.withColumn("epochs", epochs)

    draw_sizes = materialize(
        sampling_inputs.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    )
    candidates = with_running_totals(draw_sizes, ["key", "draw"], end="size")
    candidates = candidates.join(
        broadcast_if_small(sources, _MAX_BROADCAST_SOURCES), "key"
    )
    # Select a document if more than half of it fits, which brings the total closest to the target.
    midpoint = (
        F.col("end") - (F.col("source_end") - F.col("source_size")) - F.col("size") / 2
    )
    selected = candidates.filter(
        midpoint < F.col("target") - F.col("epochs") * F.col("source_size")
    )
    # Group by source name rather than by the join key, so Spark can still split a skewed source in the join.
    cutoffs = selected.groupBy("source").agg(
        _source_key().alias("key"), F.max("draw").alias("last_draw")
    )
    return join_aggregate(sources, cutoffs, "key", "left").select(
        "key", "source_size", "target", "epochs", "last_draw"
    )


def _num_copies(sampling_key: Column, epochs: Column, cutoff: Column) -> Column:
    return epochs + F.when(sampling_key <= cutoff, 1).otherwise(0)


def allocate_samples(
    documents: DataFrame,
    weights: Sequence[float] | DataFrame = WEIGHT_CYCLE,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each input row appears in the mix, returning one row per input row.

    Columns: ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken``, the number of ``copies`` and the ``source``.

    The mix has ``share`` times the corpus word count, with each source capped at ``max_epochs`` times its
    own. ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0, or
    a sequence assigned round-robin to the sources in code point order, nulls last. ``quality`` defaults to
    ``prose_quality``. A source deviates from its target by at most half a document.

    A null text has size 0. Rows with the same source, id, size and quality are sampled together as
    one document. The result depends on ``seed``, but not on row order or partitioning.
    """
    sampling_inputs = materialize(_build_sampling_inputs(documents, quality, seed))
    plan = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _build_sampling_plan(sampling_inputs, weights, share, max_epochs),
    )
    copies = _num_copies(F.col("draw"), F.col("epochs"), F.col("last_draw"))
    sampled_words = (copies * F.col("size")).alias("taken")
    joined = sampling_inputs.join(
        broadcast_if_small(plan, _MAX_BROADCAST_SOURCES), "key"
    )
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix(
    documents: DataFrame,
    weights: Sequence[float] | DataFrame = WEIGHT_CYCLE,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as often as ``allocate_samples`` specifies, numbering its copies from 0 in ``epoch``.

    An existing ``epoch`` column is replaced; all other columns are unchanged.
    """

    def build_plan() -> DataFrame:
        return _build_sampling_plan(
            materialize(_build_sampling_inputs(documents, quality, seed)),
            weights,
            share,
            max_epochs,
        )

    plan_col_name = unique_column_name(documents, "plan")
    plans = materialize_and_clean_up(documents.sparkSession, build_plan).select(
        F.struct("*").alias(plan_col_name)
    )
    plan = F.col(plan_col_name)
    copies = _num_copies(
        _sampling_key(count_words(F.col("text")), quality, seed),
        plan["epochs"],
        plan["last_draw"],
    )
    joined = documents.join(
        broadcast_if_small(plans, _MAX_BROADCAST_SOURCES), _source_key() == plan["key"]
    )
    return joined.withColumn("epoch", F.explode(index_range(copies))).drop(
        plan_col_name
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return allocate_samples(read_documents(spark, data_dir))
