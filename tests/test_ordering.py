"""Test distributed row numbering, running totals and quantiles against NumPy on skewed data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import quantiles
from skyledger.operators.joins import join_aggregate
from skyledger.operators.ordering import (
    top_n_per_key,
    with_row_number,
    with_running_totals,
)
from skyledger.operators.quantiles import describe_groups
from skyledger.schemas import BIGINT, DOUBLE, STRING, columns
from skyledger.session import setting
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROW_COUNT = 3000
_rng = np.random.default_rng(5)
VALUES = np.where(
    _rng.random(ROW_COUNT) < 1 / 3, 7.0, _rng.normal(7, 100, ROW_COUNT)
).tolist()
KEYS = ["single", *_rng.choice(["hot", "hot", "hot", "a", "b"], ROW_COUNT - 1).tolist()]


@pytest.fixture
def rows(spark):
    records = [
        {"id": n, "key": key, "value": value}
        for n, (key, value) in enumerate(zip(KEYS, VALUES))
    ]
    return make_df(
        spark, columns(id=BIGINT, key=STRING, value=DOUBLE), records
    ).repartition(5)


@pytest.fixture(
    params=[(ROW_COUNT, 6), (900, 6), (900, 0), (2, 6)],
    ids=["in memory", "bracketed", "missed", "all bins"],
)
def any_method(request, monkeypatch):
    monkeypatch.setattr(quantiles, "IN_MEMORY_VALUES", request.param[0])
    monkeypatch.setattr(quantiles, "BRACKET_REACH", request.param[1])


def test_row_numbers_are_ordered_and_contiguous(rows):
    numbered_df = with_row_number(rows, [F.desc("value"), "id"], "place")
    expected = enumerate(
        sorted(range(ROW_COUNT), key=lambda n: (-VALUES[n], n)), start=1
    )
    assert_same_rows(numbered_df.select("place", "id"), expected)
    assert len(numbered_df.inputFiles()) == 8


def test_running_totals_span_partitions_and_treat_null_as_zero(rows):
    rows = rows.withColumn("hot", F.when(F.col("key") == "hot", 1))
    totals_df = with_running_totals(rows, ["id"], amount="value", hot_rows="hot")
    expected = zip(
        range(ROW_COUNT),
        np.cumsum(VALUES).tolist(),
        np.cumsum([key == "hot" for key in KEYS]).tolist(),
    )
    assert_same_rows(totals_df.select("id", "amount", "hot_rows"), expected)


def test_top_n_per_key(rows):
    sorted_ids = sorted(range(ROW_COUNT), key=lambda n: (VALUES[n], n))
    top_ids = {key: [n for n in sorted_ids if KEYS[n] == key][:4] for key in set(KEYS)}
    expected = [
        (key, rank, n)
        for key in top_ids
        for rank, n in enumerate(top_ids[key], start=1)
    ]
    assert_same_rows(
        top_n_per_key(rows, ["key"], ["value", "id"], 4, spread=3).select(
            "key", "place", "id"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "fractions", [[0, 0.001, 0.25, 0.5, 0.875, 0.95, 1], [0.2, 0.8]]
)
def test_quantiles_are_exact(rows, any_method, fractions):
    expected = []
    for key in set(KEYS):
        group = np.array(
            [value for value, row_key in zip(VALUES, KEYS) if row_key == key]
        )
        std = float(group.std(ddof=1)) if len(group) > 1 else None
        expected.append(
            (
                key,
                len(group),
                float(group.mean()),
                std,
                *np.quantile(group, fractions).tolist(),
            )
        )
    fractions_by_name = {f"q{n}": fraction for n, fraction in enumerate(fractions)}
    assert_same_rows(
        describe_groups(rows, "key", "value", fractions_by_name, ROW_COUNT), expected
    )


def test_quantiles_interpolate_between_values(spark, any_method):
    df = spark.range(4).selectExpr("'a' AS key", "double(id) AS value")
    quartiles_df = describe_groups(df, "key", "value", {"q25": 0.25, "q50": 0.5}, 4)
    assert_same_rows(quartiles_df.select("q25", "q50"), [(0.75, 1.5)])


def test_join_aggregate_splits_skewed_partitions(spark):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).filter("id + count > 0")
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
    ):
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
