"""Score texts with a byte-level context-tree model of the corpus and a word-frequency baseline.

Both scores sum a per-unit value over a text's *units*, which are its byte n-grams or its words. The
first pass counts all units, Spark turns the counts into lookup tables, and a second pass sums the values.
The tables grow with the corpus and stay distributed. Only a bounded number of the most frequent
units is broadcast; the rest are looked up with a join, so every unit gets its exact value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    TokenizedTexts,
    hash_strings,
    build_list_array,
    map_texts,
    sizes_to_offsets,
    iter_chunk_slices,
    pre_aggregate,
    split_words,
)
from skyledger.llm.context_tree import MAX_DEPTH, compute_gram_log_probabilities
from skyledger.llm.corpus import in_fold, read_documents, text_or_empty
from skyledger.sources.scratch import materialize_and_clean_up, materialize

_WORDS, _GRAMS = 0, 1
# This byte never occurs in UTF-8, so it serves as both left padding and the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"


class _EncodedUnits(NamedTuple):
    """Flattened units of a batch, dictionary-encoded as ``codes`` into ``keys``; every text has at least one."""

    keys: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray


def _encode_words(words: TokenizedTexts) -> _EncodedUnits:
    """Encode words by their hashes, appending the empty word to each text as an end-of-text marker."""
    keys = np.append(hash_strings(words.vocabulary), hash_strings(pa.array([""])))
    return _EncodedUnits(
        keys,
        np.insert(words.codes, np.cumsum(words.sizes), len(keys) - 1),
        words.sizes + 1,
    )


def _encode_grams(words: TokenizedTexts, depth: int) -> _EncodedUnits:
    """Encode each byte of the space-joined words, and the end marker, with its ``depth`` preceding bytes."""
    joined = pc.binary_join(
        build_list_array(
            words.sizes, words.vocabulary.cast(pa.binary()).take(words.codes)
        ),
        b" ",
    )
    sizes = pc.binary_length(joined).to_numpy() + 1
    stream = np.frombuffer(
        b"".join(
            _BOUNDARY_BYTE * depth + text + _BOUNDARY_BYTE
            for text in joined.to_pylist()
        ),
        np.uint8,
    )
    grams = np.zeros(len(stream) - depth, np.int64)
    for offset in range(depth + 1):
        grams <<= 8
        grams |= stream[offset : offset + len(grams)]
    cross_text_indices = (
        sizes_to_offsets(sizes + depth)[1:-1, None] - np.arange(1, depth + 1)
    ).ravel()
    encoded = pa.array(np.delete(grams, cross_text_indices)).dictionary_encode()
    return _EncodedUnits(
        encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), sizes
    )


def _encode_units(texts: pa.Array, depth: int) -> tuple[_EncodedUnits, _EncodedUnits]:
    words = split_words(texts)
    return _encode_words(words), _encode_grams(words, depth)


def _count_units(texts: DataFrame, depth: int) -> DataFrame:
    """Count occurrences per ``kind`` and ``unit``, in all texts (``uses``) and in training texts (``count``)."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        for kind, (keys, codes, sizes) in enumerate(
            _encode_units(batch["text"], depth)
        ):
            train_codes = codes[np.repeat(is_training, sizes)]
            total_counts, train_counts = (
                np.bincount(subset, minlength=len(keys))
                for subset in (codes, train_codes)
            )
            yield pa.table(
                {
                    "kind": np.full(len(keys), kind),
                    "unit": keys,
                    "uses": total_counts,
                    "count": train_counts,
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            table
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
            for table in count_batch(batch[chunk])
        )
        return pre_aggregate(tables, ["kind", "unit"])

    partial_counts = texts.select("text", "training").mapInArrow(
        count_partition, "kind long, unit long, uses long, count long"
    )
    return partial_counts.groupBy("kind", "unit").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _compute_unit_scores(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each unit's score: log10(count + 1) for a word, and the log10 probability for an n-gram."""
    word_scores = counts.filter(F.col("kind") == _WORDS).withColumn(
        "value", F.log10(F.col("count") + 1)
    )
    gram_counts = counts.filter(F.col("kind") == _GRAMS)
    gram_scores = compute_gram_log_probabilities(
        gram_counts.withColumnRenamed("unit", "gram"), depth
    ).toDF("unit", "value")
    return word_scores.unionByName(gram_counts.join(gram_scores, "unit")).drop("count")


def _collect_frequent_units(
    unit_scores: DataFrame, max_units: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and the scores of at most ``max_units`` of the most frequent units."""
    frequency_bin = F.floor(F.log2("uses"))
    histogram = sorted(
        unit_scores.groupBy(frequency_bin).count().collect(), reverse=True
    )
    num_bins = np.searchsorted(
        np.cumsum([num_units for _, num_units in histogram]), max_units, side="right"
    )
    frequent_units = unit_scores.filter(
        frequency_bin.isin([exponent for exponent, _ in histogram[:num_bins]])
    )
    table = frequent_units.select("unit", "value").toArrow().sort_by("unit")
    return table["unit"].to_numpy(), table["value"].to_numpy()


def _compute_partial_sums(
    units: _EncodedUnits, frequent_keys: np.ndarray, frequent_scores: np.ndarray
) -> pa.Array:
    """Sum the scores of each text's frequent units.

    Returns a struct per text: its ``size`` in units, the ``total`` of those scores, how many of them are
    ``positive``, and the ``rare`` units that still need to be looked up.
    """
    indices = np.searchsorted(frequent_keys, units.keys)
    found = indices < len(frequent_keys)
    found[found] = frequent_keys[indices[found]] == units.keys[found]
    key_scores = np.zeros(len(units.keys))
    key_scores[found] = frequent_scores[indices[found]]
    starts = sizes_to_offsets(units.sizes)[:-1]
    is_rare = ~found[units.codes]
    scores = key_scores[units.codes]
    columns = {
        "size": pa.array(units.sizes, pa.int64()),
        "total": pa.array(np.add.reduceat(scores, starts)),
        "positive": pa.array(np.add.reduceat(scores > 0, starts, dtype=np.int64)),
        "rare": build_list_array(
            np.add.reduceat(is_rare, starts, dtype=np.int64),
            units.keys[units.codes[is_rare]],
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _sum_scores_per_document(
    texts: DataFrame, unit_scores: DataFrame, depth: int, max_broadcast_units: int
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``n_bytes``, ``word_total`` and ``gram_total`` for each text."""
    kind = F.col("kind")
    lookups = [
        _collect_frequent_units(
            unit_scores.filter(kind == unit_kind), max_broadcast_units
        )
        for unit_kind in (_WORDS, _GRAMS)
    ]
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(lookups)

    def sum_chunk(chunk: pa.Array) -> pa.Array:
        sums = [
            _compute_partial_sums(units, *lookup)
            for units, lookup in zip(
                _encode_units(chunk, depth), broadcast_lookups.value
            )
        ]
        return pa.StructArray.from_arrays(sums, ["words", "grams"])

    sums_type = "struct<size: long, total: double, positive: long, rare: array<long>>"
    sums = map_texts(sum_chunk, f"words {sums_type}, grams {sums_type}", F.col("text"))
    partial_sums = texts.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")
    # Materialize the row ids before using them, so recomputation after an executor loss cannot change them.
    partial_sums = materialize(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )

    rare_units = partial_sums.select(
        "row", F.posexplode(F.array("words.rare", "grams.rare")).alias("kind", "units")
    )
    rare_units = rare_units.select(
        "row", kind.cast("long"), F.explode("units").alias("unit")
    ).join(unit_scores, ["kind", "unit"])
    rare_sums = rare_units.groupBy("row").agg(
        F.count_if((kind == _WORDS) & (F.col("value") > 0)).alias("known"),
        F.sum(F.when(kind == _WORDS, F.col("value"))).alias("word_rest"),
        F.sum(F.when(kind == _GRAMS, F.col("value"))).alias("gram_rest"),
    )
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        F.col("words.size").alias("n_tokens"),
        (F.col("words.positive") + F.zeroifnull("known")).alias("n_known"),
        F.col("grams.size").alias("n_bytes"),
        (F.col("words.total") + F.zeroifnull("word_rest")).alias("word_total"),
        (F.col("grams.total") + F.zeroifnull("gram_rest")).alias("gram_total"),
    )


def score_likelihood(
    documents: DataFrame,
    is_training: Column,
    depth: int = 4,
    max_broadcast_units: int = 1_000_000,
) -> DataFrame:
    """Score every input row with models trained on the rows where ``is_training`` is true.

    ASCII letters are lowercased. A text's tokens are its words plus an end marker; null is treated as empty.

    * ``doc_id``, ``n_tokens``, and ``n_known``, the number of tokens that occur among the ``train_tokens``.
    * ``base_score``: the log10 probability under add-one smoothed token frequencies.
    * ``score``: the log10 probability of the UTF-8 bytes of the space-joined words and the end marker,
      under context-tree weighting over ``depth`` bytes. ``bits_per_byte`` expresses it as a code length.

    Duplicate rows are each counted. Without training rows, every byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")

    def compute_scores() -> DataFrame:
        texts = documents.select(
            "doc_id",
            text_or_empty().alias("text"),
            is_training.eqNullSafe(True).alias("training"),
        )
        counts = materialize(_count_units(texts, depth))
        train_words = counts.filter((F.col("kind") == _WORDS) & (F.col("count") > 0))
        num_train_tokens, vocab_size = train_words.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        unit_scores = materialize_and_clean_up(
            documents.sparkSession, lambda: _compute_unit_scores(counts, depth)
        )
        return _sum_scores_per_document(
            texts, unit_scores, depth, max_broadcast_units
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(num_train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("word_total")
                - F.col("n_tokens") * math.log10(num_train_tokens + vocab_size + 1)
            ).alias("base_score"),
            F.col("gram_total").alias("score"),
            (-F.col("gram_total") / math.log10(2) / F.col("n_bytes")).alias(
                "bits_per_byte"
            ),
        )

    return materialize_and_clean_up(documents.sparkSession, compute_scores)


def likelihood_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on six of seven folds; the other fold is flagged ``held_out``."""
    held_out = in_fold(2, 7)
    scores = score_likelihood(read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
