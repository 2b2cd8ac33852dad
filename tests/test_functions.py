"""Test column expressions against Python and NumPy reference results."""

from __future__ import annotations

import json as pyjson
from datetime import datetime, timedelta

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import json, times
from skyledger.functions.numbers import round_scaled
from skyledger.functions.parsing import as_double, as_integer, as_iso_timestamp
from skyledger.schemas import DOUBLE, STRING, TIMESTAMP, columns
from tests.support import make_df, parse_strict_json, values

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(-1e300, 1e300)
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=4), children, max_size=3),
    max_leaves=6,
)


def evaluate_expression(spark, data_type, inputs, expression) -> list:
    df = make_df(spark, columns(x=data_type), ({"x": value} for value in inputs))
    return values(df.select(expression.alias("y")), "y")


@few_examples
@given(documents=st.lists(json_values, min_size=10, max_size=20))
def test_json_parsing_requires_exactly_one_complete_value(spark, documents):
    # Synthetic corruption: truncation, duplication and trailing text.
    valid_texts = [pyjson.dumps(document, ensure_ascii=False) for document in documents]
    texts = [
        t
        for s in valid_texts
        for t in (s, f"\r\n {s}\t", s[:-1], f"{s},{s}", f"{s} x", f"{s}]", f"{s},[0]]")
    ]
    expected = [parse_strict_json(text) for text in texts]

    parsed = evaluate_expression(spark, STRING, texts, F.to_json(json.parse_value("x")))
    assert [parse_strict_json(text) for text in parsed] == expected
    arrays = evaluate_expression(spark, STRING, texts, F.to_json(json.parse_array("x")))
    assert [parse_strict_json(text) for text in arrays] == [
        v if isinstance(v, list) else ... for v in expected
    ]


def test_duplicate_keys_and_oversized_elements_do_not_drop_records(spark):
    elements = [
        '{"a": 1, "a": 2}',
        "[" * 5000 + "]" * 5000,
        "1" * 1001,
        '{"' + "k" * 60_000 + '" : 1}',
    ]
    texts = [f'[{{"n": 1}}, {element}, {{"n": "],"}}]' for element in elements]
    assert (
        evaluate_expression(
            spark, STRING, texts, json.get_string(json.parse_value("x"), "$[2].n")
        )
        == ["],"] * 4
    )
    assert evaluate_expression(
        spark, STRING, texts[:1], F.to_json(json.parse_array("x")[1])
    ) == ['{"a":2}']
    payloads = evaluate_expression(
        spark, STRING, texts[1:], json.parse_array_with_payloads("x")["payload"]
    )
    assert [middle.strip() for _, middle, _ in payloads] == elements[1:]

    malformed = [
        "[NaN]",
        *(text[:-1] for text in texts),
        *(f"{text} x" for text in texts),
    ]
    assert set(
        evaluate_expression(spark, STRING, malformed, json.parse_array("x").isNull())
    ) == {True}
    assert set(
        evaluate_expression(spark, STRING, malformed, json.parse_value("x").isNull())
    ) == {True}


def test_as_double_accepts_only_decimal_strings(spark):
    valid = {
        "27.5": 27.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "1.": 1.0,
        "1e3": 1000.0,
        "0.30000000000000004": 0.1 + 0.2,
    }
    invalid = [
        "",
        "abc",
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "72F",
        "1d",
        "0x1p3",
        "1,5",
        "1e",
        "--",
        None,
    ]
    assert evaluate_expression(
        spark, STRING, [*valid, *invalid], F.expr(as_double("x"))
    ) == [*valid.values(), *[None] * 13]


def test_as_integer_preserves_64_bit_precision_and_rejects_fractions(spark):
    cases = {
        "7200.0": 7200,
        "1.7E9": 1_700_000_000,
        "1.5": None,
        "x": None,
        "1e999": None,
        str(2**63): None,
    }
    cases |= {str(number): number for number in (2**53 + 1, 2**63 - 1, -(2**63))}
    assert evaluate_expression(spark, STRING, cases, F.expr(as_integer("x"))) == list(
        cases.values()
    )
    assert evaluate_expression(
        spark, STRING, [str(2**31 - 1), str(2**31)], F.expr(as_integer("x", "int"))
    ) == [2**31 - 1, None]


def test_rounding_matches_numpy_on_ties(spark):
    ties = np.arange(-5000, 5000) / 1000
    assert (
        evaluate_expression(spark, DOUBLE, ties.tolist(), round_scaled(F.col("x"), 2))
        == np.round(ties, 2).tolist()
    )


def test_timestamp_conversions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    dst_overlap_time = datetime(2024, 11, 3, 1, 30, 0, 5000)
    timestamps = [dst_gap_time, dst_overlap_time, datetime.min, datetime.max]
    micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    texts = [ts.isoformat() for ts in timestamps]

    assert (
        evaluate_expression(spark, TIMESTAMP, timestamps, times.to_epoch_micros("x"))
        == micros
    )
    assert (
        evaluate_expression(
            spark,
            TIMESTAMP,
            timestamps,
            times.from_epoch_micros(times.to_epoch_micros("x")),
        )
        == timestamps
    )
    assert (
        evaluate_expression(
            spark, TIMESTAMP, timestamps, times.format_iso_timestamp(F.col("x"))
        )
        == texts
    )
    assert (
        evaluate_expression(spark, STRING, texts, F.expr(as_iso_timestamp("x")))
        == timestamps
    )


def test_partial_and_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2024-03-10",
        "2024",
        "2024-02-30T00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-10T02:30:00Z",
        "now",
    ]
    assert (
        evaluate_expression(spark, STRING, texts, F.expr(as_iso_timestamp("x")))
        == [None] * 6
    )
