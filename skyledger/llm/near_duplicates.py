"""Group near-duplicate documents using MinHash LSH with tensored banding, verified on full shingle sets.

1. Documents with identical shingle sets are linked immediately, and only one representative continues.
2. Each pair of a document's collection keys identifies an LSH bucket. The document whose keys are most
   widely shared is the bucket's *leader*, and all buckets with the same leader form a *star*. Every
   candidate pair lies within a star, so the pairs never have to be enumerated.
3. Each document is compared with the leader it shares the most buckets with. This resolves a cluster
   of duplicates of any size in linear time.
4. Members not yet known to be connected to their star's leader are unresolved (``stray``). They are
   compared with the whole star in bounded-size tiles that return only spanning edges.
5. The groups are the connected components of the verified edges.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.components import connected_components
from skyledger.llm.corpus import MAX_BROADCAST_IDS, index_range, read_documents
from skyledger.llm.shingles import SimilarityConfig
from skyledger.operators.joins import broadcast_if_small, join_aggregate
from skyledger.sources.scratch import materialize_and_clean_up, materialize

# Approximate number of documents per block; fewer if they are long. A tile is a pair of blocks.
BLOCK_DOCUMENTS = 256
_LONG_TEXT_BYTES = 8192


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. There are
    no false positive edges; a true edge is missed with probability ``similarity.miss_probability``, which
    by default is 8 in a million at the threshold and falls steeply above it.

    A null, empty or blank text has no shingles and no edges. Rows that share an id are treated as one
    document with the edges of all their texts. A row with a null id has no component and is kept.
    """

    def compute_groups() -> DataFrame:
        signature = map_texts(
            similarity.signatures,
            "n_shingles long, digest binary, keys array<long>",
            F.col("text"),
        )
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        signatures = materialize(
            texts.select("doc_id", signature.alias("signature")).select(
                "doc_id", "signature.*"
            )
        )
        components = connected_components(
            _find_duplicate_edges(texts, signatures, similarity, block_documents)
        )
        component_id = F.coalesce("root", "doc_id")
        return signatures.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    return materialize_and_clean_up(documents.sparkSession, compute_groups)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    groups = near_duplicate_groups(documents, similarity)
    dropped_or_repeated = (
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    flagged_ids = broadcast_if_small(
        materialize(dropped_or_repeated.drop("count")), MAX_BROADCAST_IDS
    )
    deduplicated = documents.join(
        flagged_ids.filter("kept"), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        documents.join(flagged_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .to(documents.schema.toNullable())
    )


def _find_duplicate_edges(
    documents: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return id pairs with the same connected components as the full set of near-duplicate pairs."""
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = valid_signatures.groupBy("digest", "keys").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets)
    exact_edges = valid_signatures.join(
        distinct_sets.filter("copies > 1").select("digest", "first"), "digest"
    ).select("doc_id", "first")

    stars = materialize(
        _build_candidate_stars(
            distinct_sets.select(F.col("first").alias("doc_id"), "keys")
        )
    )
    texts = materialize(_get_candidate_texts(documents, stars))
    leader_edges = materialize(_verify_against_leaders(stars, texts, similarity))
    members = materialize(
        _get_unresolved_members(stars, leader_edges, texts, block_documents)
    )
    members = members.join(
        _find_isolated_texts(members, texts, similarity), "text_key", "left_anti"
    )
    return exact_edges.union(leader_edges).union(
        _compare_block_pairs(materialize(members), texts, similarity)
    )


def _build_candidate_stars(signatures: DataFrame) -> DataFrame:
    """Return ``(leader, doc_id, buckets)``: a document's bucket count per leader, including itself as leader."""
    doc_keys = signatures.select("doc_id", F.explode("keys").alias("key"))
    # A bucket can only hold a second document if both of its keys are shared, so most buckets are never built.
    shared_keys = join_aggregate(
        doc_keys, doc_keys.groupBy("key").count().filter("count > 1"), "key"
    )
    candidates = shared_keys.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("key")).alias("keys"),
        F.sum("count").alias("typicality"),
    )
    bucket_entries = _explode_buckets(
        materialize(candidates.filter(F.size("keys") > 1))
    )
    leaders = bucket_entries.groupBy("bucket").agg(
        F.max(F.struct("typicality", "doc_id"))["doc_id"].alias("leader"),
        F.count("*").alias("size"),
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the entries.
    entries_with_leader = join_aggregate(
        bucket_entries.hint("merge"), leaders.filter("size > 1"), "bucket"
    )
    return entries_with_leader.groupBy("leader", "doc_id").agg(
        F.sum("buckets").alias("buckets")
    )


def _explode_buckets(documents: DataFrame) -> DataFrame:
    """Return one row per document and ``bucket``, with the number of equivalent ``buckets`` it represents.

    Keys shared by the same documents produce buckets with the same members, and near duplicates have many
    such keys. Each key is therefore replaced by a 64-bit fingerprint of its document ids before pairing.
    """
    doc_keys = documents.select("doc_id", "typicality", F.explode("keys").alias("key"))
    fingerprints = doc_keys.groupBy("key").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("name"), F.count("*").alias("holders")
    )
    fingerprint_counts = (
        join_aggregate(doc_keys, fingerprints.filter("holders > 1"), "key")
        .groupBy("doc_id", "typicality", "name")
        .count()
    )
    fingerprint_lists = fingerprint_counts.groupBy("doc_id", "typicality").agg(
        F.sort_array(F.collect_list(F.struct("name", "count"))).alias("names")
    )
    exploded = materialize(fingerprint_lists).select(
        "*", F.posexplode("names").alias("place", "first")
    )
    pairs = exploded.select(
        "*", F.explode(F.slice("names", 1, F.col("place") + 1)).alias("second")
    )
    bucket_count = F.expr(
        "if(first = second, first.count * (first.count - 1) DIV 2, first.count * second.count)"
    )
    bucket_id = F.xxhash64("first.name", "second.name")
    return pairs.select(
        bucket_id.alias("bucket"), "doc_id", "typicality", bucket_count.alias("buckets")
    ).filter("buckets > 0")


def _get_candidate_texts(documents: DataFrame, stars: DataFrame) -> DataFrame:
    """Return the distinct texts of the documents that belong to a star."""
    candidate_ids = broadcast_if_small(
        materialize(stars.select("doc_id").distinct()), MAX_BROADCAST_IDS
    )
    texts = (
        documents.join(candidate_ids, "doc_id", "left_semi")
        .filter("text IS NOT NULL")
        .distinct()
    )
    return texts.withColumns(
        {"text_key": F.xxhash64("doc_id", "text"), "bytes": F.octet_length("text")}
    )


def _verify_against_leaders(
    stars: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, follows)`` for near duplicates of the leader they share the most buckets with."""
    best_leader = F.max(F.struct("buckets", "leader"))["leader"].alias("follows")
    pairs = (
        stars.filter("doc_id != leader")
        .groupBy("doc_id")
        .agg(best_leader)
        .alias("pair")
    )
    # Avoid renaming columns, so both joins reuse the same shuffle of the texts.
    pairs = pairs.join(texts.alias("own"), F.col("own.doc_id") == F.col("pair.doc_id"))
    pairs = pairs.join(texts.alias("other"), F.col("other.doc_id") == F.col("follows"))
    is_near_duplicate = map_texts(
        similarity.are_linked, "boolean", F.col("own.text"), F.col("other.text")
    )
    return pairs.filter(is_near_duplicate).select("pair.doc_id", "follows").distinct()


def _get_unresolved_members(
    stars: DataFrame, leader_edges: DataFrame, texts: DataFrame, block_documents: int
) -> DataFrame:
    """Return all members of stars with an unresolved member, each with the fraction of a block it fills (``load``).

    Members of the same ``group`` are known to be connected. The leader's group uses the leader's id.
    """
    joined = stars.join(leader_edges, "doc_id", "left").join(
        leader_edges.toDF("leader", "leader_follows"), "leader", "left"
    )
    group = F.coalesce("follows", "doc_id")
    is_resolved = F.arrays_overlap(
        F.array("doc_id", group),
        F.array("leader", F.coalesce("leader_follows", "leader")),
    )
    members = joined.select(
        "leader",
        "doc_id",
        (~is_resolved).alias("stray"),
        F.when(is_resolved, F.col("leader")).otherwise(group).alias("group"),
    )
    members = materialize(members)
    unresolved_stars = join_aggregate(
        members, members.filter("stray").select("leader").distinct(), "leader"
    )
    block_fraction = (
        F.greatest(F.col("bytes") / _LONG_TEXT_BYTES, F.lit(1)) / block_documents
    )
    return unresolved_stars.join(
        texts.select("doc_id", "text_key", block_fraction.alias("load")), "doc_id"
    )


def _find_isolated_texts(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find texts with too many unique shingles to reach the similarity threshold with any other member.

    Documents that only share a passage form large stars. This linear pass prunes them before pairwise comparison.
    """
    member_texts = texts.join(
        members.select("text_key").distinct(), "text_key", "left_semi"
    )
    shingle_sets = member_texts.select(
        "text_key",
        map_texts(similarity.shingle_lists, "array<long>", F.col("text")).alias("set"),
    )
    shingles = shingle_sets.select(
        "text_key", F.size("set").alias("size"), F.explode_outer("set").alias("shingle")
    )
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("text_key").alias("text_key"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        shingle_frequencies.filter("holders = 1").groupBy("text_key", "size").count()
    )
    return unique_counts.filter(
        100 * F.col("count") > (100 - similarity.min_percent) * F.col("size")
    ).select("text_key")


def _compare_block_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each block of unresolved members with every other block in the same star."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")))).cast("int")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = list(
            similarity.spanning_links(
                tile["text"].combine_chunks(), tile["group"].to_numpy()
            )
        )
        return pa.table(
            [
                pa.array([edge[endpoint] for edge in edges], pa.int64())
                for endpoint in (0, 1)
            ],
            ["one", "other"],
        )

    is_unresolved = F.col("stray")
    unresolved_blocks = F.col("stray_blocks")
    resolved_blocks = F.col("other_blocks")
    block_counts = members.groupBy("leader").agg(
        count_blocks(is_unresolved).alias("stray_blocks"),
        F.coalesce(count_blocks(~is_unresolved), F.lit(1)).alias("other_blocks"),
    )
    block_id = F.when(is_unresolved, F.pmod("text_key", unresolved_blocks)).otherwise(
        unresolved_blocks + F.pmod("text_key", resolved_blocks)
    )
    assigned = join_aggregate(
        members, block_counts.filter(unresolved_blocks > 0), "leader"
    ).withColumn("block", block_id)
    partner_block = F.explode(
        index_range(
            F.when(is_unresolved, unresolved_blocks + resolved_blocks).otherwise(
                unresolved_blocks
            )
        )
    ).alias("partner")
    replicated = (
        assigned.join(texts, ["doc_id", "text_key"])
        .select("*", partner_block)
        .filter("partner != block")
    )
    tile_key = F.struct(
        "leader",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    tiles = replicated.select(tile_key.alias("tile"), "group", "text")
    return tiles.groupBy("tile").applyInArrow(find_tile_edges, "one long, other long")


def near_duplicate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents at 80% similarity of word bigrams, which tolerates scattered edits."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
