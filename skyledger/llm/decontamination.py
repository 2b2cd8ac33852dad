"""Detect benchmark items in documents using SimHash over sliding windows, in native Spark expressions.

Each window has as many words as an item and gets a 64-bit fingerprint. Multi-index hashing on the
fingerprint's eight bytes returns every item within the Hamming radius (Norouzi et al., CVPR 2012), and
candidates are verified by the exact weighted Jaccard similarity of their shingles.

Nearly all windows overlap too little with any item to pass verification, so prefix filtering avoids
generating them. Each item has *anchors*: enough of its rarest shingles that the rest alone cannot reach
the similarity threshold. Fingerprinting only the windows that contain an anchor therefore misses no matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import (
    with_pushdown_barrier,
    let,
    index_range,
    read_corpus_table,
    read_documents,
    row_key,
    unique_column_name,
)
from skyledger.operators.joins import broadcast_if_small, join_aggregate
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize_and_clean_up, materialize

_SIMHASH_BLOCKS = 8
_MAX_BROADCAST_ROWS = 1_000_000
# Four 16-bit vote counters are packed into one long. The two limits below prevent them from overflowing.
_PACKED_COUNTER_MASK = 0x0001_0001_0001_0001
_MAX_WORD_WEIGHT = 16
_MAX_CHUNK_WORDS = 128


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document window to a benchmark item.

    Words are case-insensitive runs of letters and digits. Fingerprints may differ in up to ``radius`` bits.
    The Jaccard similarity of the ``shingle_words``-word shingle sets, weighted by character length, must
    reach ``min_similarity``. The defaults tolerate about one changed word in twelve.

    At most ``anchors_per_pass`` anchors are broadcast at once, subject to hash bucket imbalance. A
    larger benchmark takes several passes over the corpus, which is never shuffled.
    """

    radius: int = 15
    shingle_words: int = 3
    min_similarity: float = 0.6
    anchors_per_pass: int = 2_000_000


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best-matching window for each document and each benchmark item (``item_id``, ``text``) it contains.

    Columns: ``document`` (its ``row_key``), ``item_id``, ``similarity``, zero-based ``first_word``, ``n_words``
    and the Hamming ``distance``. Ties go to the earliest window. A document shorter than an item is a
    single window. Items over 128 words are split into equal chunks, any of which may match.
    Texts that are null or shorter than a shingle never match, and duplicate rows count once.
    """

    def compute_matches() -> DataFrame:
        item_chunks = materialize(_chunk_benchmark_items(benchmark, config))
        chunks = materialize(item_chunks.drop("item_id").distinct())
        windows = _extract_candidate_windows(
            documents, materialize(_select_anchors(chunks, config)), config
        )
        verified = _verify_candidates(
            _join_within_hamming_radius(windows, chunks, config.radius), chunks, config
        )
        sort_key = F.struct(
            (-F.col("similarity")).alias("negated"), "first_word", "n_words", "distance"
        )
        best = verified.join(item_chunks.select("piece", "item_id"), "piece").groupBy(
            "document", "item_id"
        )
        best = best.agg(F.min(sort_key).alias("best")).select(
            "document", "item_id", "best.*"
        )
        return best.withColumn("negated", -F.col("negated")).withColumnRenamed(
            "negated", "similarity"
        )

    return materialize_and_clean_up(documents.sparkSession, compute_matches)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the highest ``similarity`` (0 if no match) for each input row."""
    matches = find_benchmark_matches(documents, benchmark, config).groupBy("document")
    matches = matches.agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.max("similarity").alias("best"),
    )
    return join_aggregate(
        documents.select("doc_id", row_key().alias("document")),
        matches,
        "document",
        "left",
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("items", F.array()).alias("item_ids"),
        F.zeroifnull("best").alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, leaving all columns unchanged."""
    key_col = unique_column_name(documents, "document")
    matches = find_benchmark_matches(documents, benchmark, config).select(
        F.col("document").alias(key_col)
    )
    return documents.join(
        broadcast_if_small(matches, _MAX_BROADCAST_ROWS),
        row_key() == F.col(key_col),
        "left_anti",
    )


def normalize_words(text: Column) -> Column:
    """Tokenize into uppercase runs of letters and digits. Unlike lowercasing, this also equates German sharp s and ss."""
    return F.regexp_extract_all(
        F.upper(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def simhash(words: Column) -> Column:
    """Compute the SimHash of up to 128 words: a bitwise majority vote of their hashes, weighted by word length."""

    def to_feature(word: Column) -> Column:
        weight = F.least(F.length(word), F.lit(_MAX_WORD_WEIGHT))
        return F.struct(F.xxhash64(word).alias("hash"), weight.alias("weight"))

    def majority_vote(features: Column, total_weight: Column) -> Column:
        def set_four_bits(bits: Column, shift: Column) -> Column:
            def add_vote(counters: Column, feature: Column) -> Column:
                hash_bits = F.call_function(
                    "shiftright", feature["hash"], shift
                ).bitwiseAND(_PACKED_COUNTER_MASK)
                return counters + hash_bits * feature["weight"]

            # Bias each counter so that bit 14 is set exactly when it receives more than half the total weight.
            initial_counters = (
                (1 << 14) - 1 - F.shiftright(total_weight, 1)
            ) * _PACKED_COUNTER_MASK
            majority_bits = F.shiftright(
                F.aggregate(features, initial_counters, add_vote), 14
            ).bitwiseAND(_PACKED_COUNTER_MASK)
            return bits.bitwiseOR(F.call_function("shiftleft", majority_bits, shift))

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(15)), F.lit(0).cast("long"), set_four_bits
        )

    def compute_fingerprint(features: Column) -> Column:
        return F.aggregate(
            features,
            F.lit(0),
            lambda acc, feature: acc + feature["weight"],
            partial(majority_vote, features),
        )

    return let(F.transform(words, to_feature), compute_fingerprint)


def _build_shingles(words: Column, width: int) -> Column:
    starts = index_range(F.size(words) - width + 1)
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start + 1, width), " ")
        )
    )


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _shingle_hash(words: Column, start: Column | int, width: int) -> Column:
    return F.xxhash64(*(words[start + offset] for offset in range(width)))


def _chunk_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Split items into chunks with ``item_id``, ``piece``, ``n_words``, ``item_print`` and ``item_shingles``.

    ``piece`` is a content hash, so identical chunks share a key.
    """
    words = F.col("words")
    chunk_index = F.col("number")
    word_count = F.size(words).cast("long")
    num_chunks = F.ceil(word_count / _MAX_CHUNK_WORDS).cast("int")
    start, end = (
        F.floor(word_count * boundary / num_chunks).cast("int")
        for boundary in (chunk_index, chunk_index + 1)
    )
    items = benchmark.select("item_id", normalize_words(F.col("text")).alias("words"))
    items = items.filter(word_count >= config.shingle_words).withColumn(
        "number", F.explode(index_range(num_chunks))
    )
    return (
        items.select("item_id", F.slice(words, start + 1, end - start).alias("words"))
        .distinct()
        .select(
            "item_id",
            F.xxhash64(words).alias("piece"),
            F.size(words).alias("n_words"),
            simhash(words).alias("item_print"),
            _build_shingles(words, config.shingle_words).alias("item_shingles"),
        )
    )


def _select_anchors(chunks: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``(anchor, n_words)`` pairs: an anchor shingle's hash and the window size to extract around it."""
    total_weight = _shingle_weight(F.col("item_shingles")).alias("total")
    shingles = chunks.select(
        "piece", "n_words", total_weight, F.explode("item_shingles").alias("shingle")
    )
    shingles = join_aggregate(shingles, shingles.groupBy("shingle").count(), "shingle")
    by_frequency_desc = Window.partitionBy("piece").orderBy(
        F.desc("count"), F.length("shingle"), "shingle"
    )
    cumulative_share = F.sum(F.length("shingle")).over(by_frequency_desc) / F.col(
        "total"
    )
    anchor_shingles = shingles.withColumn("share", cumulative_share).filter(
        F.col("share") >= config.min_similarity
    )
    anchor = _shingle_hash(F.split("shingle", " "), 0, config.shingle_words)
    return anchor_shingles.select(anchor.alias("anchor"), "n_words").distinct()


def _extract_candidate_windows(
    documents: DataFrame, anchors: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each distinct window containing an anchor for its size, with its ``words`` and fingerprint (``print``)."""
    words = F.col("words")
    window_size = F.col("n_words")
    position = F.col("place")
    section = F.col("section")
    shingles = documents.select(
        row_key().alias("document"), normalize_words(F.col("text")).alias("words")
    )
    shingles = shingles.withColumn(
        "place", F.explode(index_range(F.size(words) - config.shingle_words + 1))
    )
    shingles = shingles.withColumn(
        "anchor", _shingle_hash(words, position, config.shingle_words)
    )
    num_passes = max(math.ceil(anchors.count() / config.anchors_per_pass), 1)
    anchor_buckets = (
        anchors.filter(F.pmod("anchor", num_passes) == i) for i in range(num_passes)
    )
    hits = reduce(
        DataFrame.union,
        (shingles.join(F.broadcast(bucket), "anchor") for bucket in anchor_buckets),
    )

    # Nearby hits produce mostly the same windows. Merge them per section of ``n_words`` start positions,
    # so that only a short span of the text is shuffled, and only once.
    min_start = F.greatest(position + config.shingle_words - window_size, F.lit(0))
    max_start = F.least(position, F.greatest(F.size(words) - window_size, F.lit(0)))
    hits = hits.withColumn(
        "section",
        F.explode(
            F.sequence(min_start - min_start % window_size, max_start, window_size)
        ),
    )
    spans = hits.groupBy(
        "document",
        window_size,
        section,
        F.slice(words, section + 1, 2 * window_size - 1).alias("stretch"),
    ).agg(
        F.min(F.greatest(min_start, section)).alias("lowest"),
        F.max(F.least(max_start, section + window_size - 1)).alias("highest"),
    )
    # The spans are small but CPU-intensive, so repartition explicitly to stop AQE from coalescing their partitions.
    spans = spans.repartition(
        shuffle_partitions(documents.sparkSession), "document", window_size, section
    )
    windows = spans.withColumn("first_word", F.explode(F.sequence("lowest", "highest")))
    window_words = F.slice("stretch", F.col("first_word") - section + 1, window_size)
    return windows.select(
        "document",
        window_size,
        "first_word",
        with_pushdown_barrier(words=window_words, print=simhash(window_words)),
    )


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    return [
        F.shiftright(fingerprint, 8 * block).bitwiseAND(0xFF)
        for block in range(_SIMHASH_BLOCKS)
    ]


def _join_within_hamming_radius(
    windows: DataFrame, chunks: DataFrame, radius: int
) -> DataFrame:
    """Join each window to the chunks of the same size whose fingerprint is within Hamming distance ``radius``.

    Such fingerprints differ by at most ``radius // 8`` bits in at least one of their eight bytes, so the
    index holds every byte of a chunk's fingerprint along with all variants within that distance.
    """
    block_radius = radius // _SIMHASH_BLOCKS
    flip_masks = F.explode(
        F.lit([mask for mask in range(256) if mask.bit_count() <= block_radius])
    )
    index = chunks.select(
        "*",
        F.posexplode(F.array(*_split_fingerprint(F.col("item_print")))).alias(
            "block", "byte"
        ),
    )
    index = index.withColumn("flip", flip_masks).withColumn(
        "byte", F.col("byte").bitwiseXOR(F.col("flip"))
    )
    index = materialize(index.select("n_words", "block", "byte", "piece", "item_print"))
    probes = windows.select(
        "*",
        F.posexplode(F.array(*_split_fingerprint(F.col("print")))).alias(
            "block", "byte"
        ),
    )
    candidates = probes.join(
        broadcast_if_small(index, _MAX_BROADCAST_ROWS), ["n_words", "block", "byte"]
    )
    diff_bits = F.col("print").bitwiseXOR(F.col("item_print"))
    # A pair can match on several blocks. Deduplicate by keeping only the first matching block.
    matching_blocks = [
        F.when(F.bit_count(byte) <= block_radius, block)
        for block, byte in enumerate(_split_fingerprint(diff_bits))
    ]
    candidates = candidates.withColumn("distance", F.bit_count(diff_bits))
    return candidates.filter(
        (F.col("distance") <= radius) & (F.col("block") == F.coalesce(*matching_blocks))
    )


def _verify_candidates(
    candidates: DataFrame, chunks: DataFrame, config: MatchConfig
) -> DataFrame:
    def weighted_jaccard(shingles: Column) -> Column:
        return _shingle_weight(
            F.array_intersect(shingles, "item_shingles")
        ) / _shingle_weight(F.array_union(shingles, "item_shingles"))

    pairs = candidates.join(chunks.select("piece", "item_shingles"), "piece")
    pairs = pairs.withColumn(
        "similarity",
        let(_build_shingles(F.col("words"), config.shingle_words), weighted_jaccard),
    )
    return pairs.filter(F.col("similarity") >= config.min_similarity)


def contaminated_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the ids of the ``benchmark`` items it contains."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
