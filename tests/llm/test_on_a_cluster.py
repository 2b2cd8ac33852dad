"""Cluster requirements: recomputed stages give identical results, and native operators need no Python workers."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from skyledger.llm.boilerplate import stripped_documents_query
from skyledger.llm.corpus import read_documents
from skyledger.llm.decontamination import contaminated_documents_query
from skyledger.llm.mixing import source_mix_query
from skyledger.llm.pseudonyms import pseudonymized_documents_query
from skyledger.llm.quality import quality_verdicts_query
from tests.llm.support import run_reference_sql
from tests.support import assert_same_rows, tuples
from tests.test_executor_loss import losing_shuffle_output


def test_results_are_unchanged_after_shuffle_output_loss(
    spark, like_a_cluster, sample_dir
):
    baseline = tuples(source_mix_query(spark, sample_dir))
    with losing_shuffle_output(spark, every_seconds=0.6, times=12):
        stripped, mixed = (
            tuples(query(spark, sample_dir))
            for query in (stripped_documents_query, source_mix_query)
        )
    assert_same_rows(
        stripped,
        run_reference_sql(
            "stripped_documents", documents=read_documents(spark, sample_dir)
        ),
    )
    assert_same_rows(mixed, baseline)


@pytest.mark.parametrize(
    "query",
    [
        pseudonymized_documents_query,
        contaminated_documents_query,
        quality_verdicts_query,
        source_mix_query,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, sample_dir, query):
    dataframe_class = type(spark.range(0))
    captured_dfs = []
    original_write_getter = dataframe_class.write.fget
    with mock.patch.object(
        dataframe_class,
        "write",
        property(lambda df: captured_dfs.append(df) or original_write_getter(df)),
    ):
        captured_dfs.append(query(spark, sample_dir))
    plans = "\n".join(df._jdf.queryExecution().simpleString() for df in captured_dfs)
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD|CartesianProduct|NestedLoopJoin", plans
    )
