"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) with one DataFrame per tree level.

A byte is predicted as eight binary decisions. A *node* is one such decision, identified by the bit
prefix of the byte and a context of 0 to ``depth`` bytes. Each node has a Krichevsky-Trofimov (KT)
estimate from its counts of zeros and ones, and gives equal prior weight to that estimate and to
splitting on one more byte of context. The result is a mixture over all pruned trees.

A *gram* is a context of ``depth`` bytes plus the next byte, packed into a long with the oldest byte most
significant. In a node id, the lowest byte is instead a 1 followed by the bit prefix, so dropping the
highest byte gives the parent's id. No aggregation group contains more than 256 nodes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

MAX_DEPTH = 6

_LOG_GAMMA_TABLE_SIZE = 32


def _log_gamma(count: Column, offset: float) -> Column:
    """Compute ``lgamma(count + offset)``, using an exact lookup for small counts and Stirling's series otherwise."""
    x = count + offset
    stirling_series = (
        (x - 0.5) * F.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x * x * x)
    )
    lookup_table = F.lit(
        [math.lgamma(n + offset) for n in range(_LOG_GAMMA_TABLE_SIZE)]
    )
    return F.when(
        count < _LOG_GAMMA_TABLE_SIZE, lookup_table[count.cast("int")]
    ).otherwise(stirling_series)


def _kt_log_probability(zeros: Column, ones: Column) -> Column:
    """Return the KT log probability of a bit sequence with these counts, which is independent of bit order."""
    return (
        _log_gamma(zeros, 0.5)
        + _log_gamma(ones, 0.5)
        - _log_gamma(zeros + ones, 1.0)
        - math.log(math.pi)
    )


def _explode_bit_decisions(grams: DataFrame) -> DataFrame:
    """Explode each gram into eight rows, each with a decision's leaf ``node`` and observed ``bit``."""
    bit_offset = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("later_bits")
    return grams.select("gram", "count", bit_offset).selectExpr(
        "gram",
        "count",
        "(gram & -256) | shiftright(256 | (gram & 255), later_bits + 1) AS node",
        "shiftright(gram, later_bits) & 1 AS bit",
    )


def _ancestor_at_depth(depth: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _build_tree_levels(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Build the tree bottom-up and return one DataFrame of nodes per level, starting at depth 0.

    ``weighted`` is the log probability of a node's training bits under its subtree's mixture, and
    ``stop`` is the posterior weight of the node's own estimate relative to its children's.
    """
    count = F.col("count")
    bit = F.col("bit")
    own_log_p = F.col("own")
    children_log_p = F.col("children")
    log_kt = _kt_log_probability(F.col("zeros"), F.col("ones"))
    leaves = decisions.groupBy("node").agg(
        F.sum(count * (1 - bit)).alias("zeros"), F.sum(count * bit).alias("ones")
    )
    levels = [materialize(leaves).withColumns({"weighted": log_kt, "stop": F.lit(1.0)})]
    weighted = (
        F.greatest(own_log_p, children_log_p)
        + F.log1p(F.exp(-F.abs(own_log_p - children_log_p)))
        - math.log(2)
    )
    for parent_depth in reversed(range(depth)):
        child_sums = (
            levels[0]
            .groupBy(_ancestor_at_depth(parent_depth))
            .sum("zeros", "ones", "weighted")
        )
        nodes = materialize(
            child_sums.toDF("node", "zeros", "ones", "children").withColumn(
                "own", log_kt
            )
        )
        levels.insert(
            0,
            nodes.withColumns(
                {
                    "weighted": weighted,
                    "stop": 1 / (1 + F.exp(children_log_p - own_log_p)),
                }
            ),
        )
    return levels


def compute_gram_log_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p`` of each gram's last byte given its context, from distinct ``gram`` and training ``count`` rows.

    This is the mixture's predictive probability after observing all training bytes. To score grams that
    did not occur in training, include them with a count of 0, which does not affect the other results.
    """
    decisions = _explode_bit_decisions(grams)
    root, *deeper_levels = _build_tree_levels(decisions, depth)

    def accumulate_mixture(nodes: DataFrame) -> DataFrame:
        """Add each node's KT prediction to the mixture, scaled by its share of the weight remaining after its ancestors."""
        scale = F.col("left") * F.col("stop") / (F.col("zeros") + F.col("ones") + 1)
        probabilities = [
            (F.col(f"p_{count_col}") + scale * (F.col(count_col) + 0.5)).alias(
                f"p_{count_col}"
            )
            for count_col in ("zeros", "ones")
        ]
        return nodes.select(
            "node", *probabilities, (F.col("left") * (1 - F.col("stop"))).alias("left")
        )

    mixture = accumulate_mixture(
        root.withColumns(
            {"p_zeros": F.lit(0.0), "p_ones": F.lit(0.0), "left": F.lit(1.0)}
        )
    )
    for parent_depth, level in enumerate(deeper_levels):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = accumulate_mixture(
            level.withColumn("parent", _ancestor_at_depth(parent_depth)).join(
                parents, "parent"
            )
        )
    bit_probability = F.when(F.col("bit") == 1, F.col("p_ones")).otherwise(
        F.col("p_zeros")
    )
    return (
        decisions.join(mixture, "node")
        .groupBy("gram")
        .agg(F.sum(F.log10(bit_probability)).alias("log10_p"))
    )
