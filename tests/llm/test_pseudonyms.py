"""Tests for PII pseudonymization. All numbers, addresses, tokens and keys are synthetic or well-known examples."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from skyledger.llm.corpus import read_documents
from skyledger.llm.feistel import FeistelCipher
from skyledger.llm.pseudonyms import (
    pseudonymize,
    pseudonymize_text,
    pseudonymized_documents_query,
    depseudonymize_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

TEST_KEY = "a made-up key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "ssn",
    "899-99-9999": "ssn",
    "+1 (555) 555-0100": "phone",
    "555-555-0100": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "first.last7@mail.example.com": "email",
    "FIRST.LAST7@MAIL.EXAMPLE.COM": "email",
    "0123456789abcdef0123456789abcdef": "secret",
}
INVALID_PII = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-05-1120",
    "078-00-1120",
    "+1 23 45",
    "192.0.2.256",
    "192.0.02.1",
    "1.2.3.4.5",
    "2023-02-29",
    "x4111111111111111",
    "version 3.0 of 1999, at 12:30 @ home",
]
CALENDAR_DATES_TEXT = " ".join(
    str(date(2023, 1, 1) + timedelta(days)) for days in range(365 + 366)
)
ADJACENT_PII_TEXT = (
    "+1 (555) 555-0100 192.0.2.17 4111111111111111### 2024-02-29T10:00, (078-05-1120)."
)
LONG_TEXT = (
    f"{generate_text(150_000, 0)} {'9' * 100_000} {'a.' * 50_000} 4111111111111111"
)
TEXTS = [
    *VALID_PII,
    *INVALID_PII,
    *EDGE_CASE_TEXTS,
    CALENDAR_DATES_TEXT,
    ADJACENT_PII_TEXT,
    LONG_TEXT,
]


@pytest.fixture(scope="module")
def hidden(spark) -> dict:
    pseudonymized_df = pseudonymize(
        make_documents_df(spark, TEXTS), TEST_KEY
    ).withColumn("back", depseudonymize_text(F.col("text"), TEST_KEY))
    return {
        TEXTS[doc_id]: row
        for doc_id, row in collect_by_doc_id(pseudonymized_df).items()
    }


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("value", VALID_PII)
def test_replaces_valid_pii_and_preserves_format(hidden, value):
    row = hidden[value]
    assert (
        row.text != value and row.kinds == [VALID_PII[value]] and row.n_pseudonyms == 1
    )
    assert re.sub(r"\w", "x", row.text) == re.sub(r"\w", "x", value)


def test_depseudonymize_restores_original_text(hidden):
    assert [text for text, row in hidden.items() if row.back != text] == []


def test_leaves_text_without_valid_pii_unchanged(hidden):
    assert [
        (hidden[text].text, hidden[text].kinds)
        for text in INVALID_PII + EDGE_CASE_TEXTS
    ] == [(text, []) for text in INVALID_PII + EDGE_CASE_TEXTS]


def test_pseudonyms_pass_checksum_and_format_validation(hidden):
    assert passes_luhn(hidden["4111111111111111"].text)
    iban = hidden["GB82 WEST 1234 5698 7654 32"].text.replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    ipaddress.ip_address(hidden["192.0.2.17"].text)


def test_pseudonyms_are_consistent_across_formats(hidden):
    pseudonyms = {text: row.text for text, row in hidden.items()}
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
        == pseudonyms[LONG_TEXT][-16:]
    )
    assert pseudonyms["29.02.2024"].split(".")[::-1] == pseudonyms["2024-02-29"].split(
        "-"
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (555) 555-0100"]) == "1" + pseudonyms[
        "555-555-0100"
    ].replace("-", "")
    assert (
        pseudonyms["FIRST.LAST7@MAIL.EXAMPLE.COM"]
        == pseudonyms["first.last7@mail.example.com"].upper()
    )
    assert hidden[ADJACENT_PII_TEXT].kinds == [
        "phone",
        "ip_address",
        "card",
        "date",
        "ssn",
    ]


def test_permutes_dates_within_year(hidden):
    days = hidden[CALENDAR_DATES_TEXT].text.split()
    assert (
        sorted(days) == CALENDAR_DATES_TEXT.split()
        and sum(map(str.__eq__, days, CALENDAR_DATES_TEXT.split())) < 10
    )


def test_feistel_cipher_is_bijective_and_depends_on_key_and_tweak(spark):
    domain = [list(values) for values in product(range(3), range(5), range(4))]
    permuted_columns = [
        FeistelCipher(key).permute(F.col("x"), F.lit([3, 5, 4]), F.lit(tweak))
        for key, tweak in ("ab", "ac", "db")
    ]
    permutations = list(
        zip(
            *spark.createDataFrame([(x,) for x in domain], "x array<int>")
            .select(*permuted_columns)
            .collect()
        )
    )
    assert all(sorted(permutation) == domain for permutation in permutations)
    assert permutations[0] != permutations[1] and permutations[0] != permutations[2]


def test_replaces_all_pii_in_sample_corpus(spark, sample_dir):
    before = collect_by_doc_id(read_documents(spark, sample_dir))
    after = collect_by_doc_id(pseudonymized_documents_query(spark, sample_dir))
    pii_pattern = r"\S+@[\w.]+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b[0-9a-f]{40}\b"
    assert after.keys() == before.keys() and any(
        row.n_pseudonyms for row in after.values()
    )
    for doc_id, row in before.items():
        pii_values = re.findall(pii_pattern, row.text) + list(
            filter(passes_luhn, re.findall(r"\b\d{16}\b", row.text))
        )
        assert len(after[doc_id].text) == len(row.text)
        assert not [value for value in pii_values if value in after[doc_id].text]
        assert after[doc_id].n_pseudonyms or after[doc_id].text == row.text


def test_handles_empty_input_and_duplicate_rows_and_rejects_empty_key(spark):
    assert pseudonymize(make_documents_df(spark, []), TEST_KEY).count() == 0
    first_row, second_row = pseudonymize(
        make_documents_df(spark, [{"doc_id": None, "text": "192.0.2.17"}] * 2), TEST_KEY
    ).collect()
    assert first_row == second_row
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize_text(F.col("text"), "")
