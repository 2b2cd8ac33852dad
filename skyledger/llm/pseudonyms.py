"""Format-preserving pseudonymization of PII, using native Spark expressions and no shuffle.

A value that matches a format and passes its validation is replaced using a keyed permutation within
that format. Equal values get equal pseudonyms in every document, regardless of digit grouping.
Different values never collide, and a pseudonym has the same length and validity as the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import let, read_documents
from skyledger.llm.feistel import (
    DIGITS,
    DIGITS_AND_LETTERS,
    HEX_DIGITS,
    FeistelCipher,
    interleave,
)

SECRET_CONFIG_KEY = "spark.skyledger.pseudonyms.secret"
# This key is public and provides no protection. It makes trial runs reproducible without any setup.
TRIAL_KEY = "trial"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _match_case(original: Column, lower_case: Column) -> Column:
    return F.when(original == F.upper(original), F.upper(lower_case)).otherwise(
        lower_case
    )


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit that completes a card number."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(
        F.reverse(_extract_matches(payload, r"\d")).cast("array<int>"), luhn_term
    )
    return F.pmod(
        F.aggregate(terms, F.lit(0), lambda acc, value: acc - value), 10
    ).cast("string")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number with a valid Luhn check digit, preserving the first (network) digit."""
    network = F.substring(value, 1, 1)
    payload = F.left(value, F.length(value) - 1)
    permuted = F.concat(
        network,
        cipher.permute_text(
            F.substr(payload, F.lit(2)), DIGITS, F.concat(F.lit("card"), network)
        ),
    )
    is_valid = (network != "0") & value.endswith(_luhn_check_digit(payload))
    return F.when(
        is_valid,
        let(
            permuted,
            lambda new_payload: F.concat(new_payload, _luhn_check_digit(new_payload)),
        ),
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    numbers = F.transform(
        _extract_matches(F.concat(account, country, F.lit("00")), r"\w"),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
        % 97,
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN with valid mod-97 check digits, preserving the country code."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    permuted = F.upper(
        cipher.permute_text(
            F.lower(account), DIGITS_AND_LETTERS, F.concat(F.lit("iban"), country)
        )
    )
    is_valid = F.substring(value, 3, 2) == _iban_check_digits(country, account)
    return F.when(
        is_valid,
        let(
            permuted,
            lambda new_account: F.concat(
                country, _iban_check_digits(country, new_account), new_account
            ),
        ),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN with an area from 001 to 899 other than 666, and a nonzero group and serial."""
    area, group, serial = (F.split(value, "-")[index].cast("int") for index in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    pseudonym = let(
        cipher.permute(ranks, F.lit([898, 99, 9999]), F.lit("ssn")),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits.

    Preserves the country code if it is delimited, and otherwise the first digit after the plus sign.
    """
    country = F.regexp_extract(value, r"^\+(?:\d{1,3}\b|\d)", 0)
    permuted = cipher.permute_text(
        F.substr(value, F.length(country) + 1), DIGITS, F.lit("phone")
    )
    return F.when(
        F.regexp_count(value, F.lit(r"\d")).between(8, 15), F.concat(country, permuted)
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address with octets up to 255 and no leading zeros, preserving each octet's width."""

    def lookup_by_width(choices: list[int]) -> Column:
        return F.transform(
            F.split(value, r"\."), lambda octet: F.lit(choices)[F.length(octet) - 1]
        )

    lower_bounds = lookup_by_width([0, 10, 100])
    radices = lookup_by_width([10, 90, 156])
    ranks = F.zip_with(
        F.split(value, r"\."), lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    new_octets = F.zip_with(
        cipher.permute(ranks, radices, F.lit("ip")),
        lower_bounds,
        lambda rank, low: rank + low,
    )
    in_range = F.zip_with(
        ranks, radices, lambda rank, radix: (rank >= 0) & (rank < radix)
    )
    return F.when(
        F.array_min(in_range), F.array_join(new_octets.cast("array<string>"), ".")
    )


def _pseudonymize_date(
    value: Column, cipher: FeistelCipher, to_iso: str, from_iso: str
) -> Column:
    """Pseudonymize a valid date, preserving the year and permuting its 5 x 73 (or, in leap years, 6 x 61) days."""

    def reformat_date(text: Column, replacement: str) -> Column:
        return F.regexp_replace(text, r"(\d+)\D(\d+)\D(\d+)", replacement)

    def permute_date(date: Column) -> Column:
        year_start = F.trunc(date, "year")
        rank = F.dayofyear(date) - 1
        is_leap_year = F.date_diff(F.add_months(year_start, 12), year_start) == 366
        radices = F.when(is_leap_year, F.lit([6, 61])).otherwise(F.lit([5, 73]))
        ranks = F.array(F.floor(rank / radices[1]), rank % radices[1])
        permuted = cipher.permute(
            ranks, radices, F.concat_ws("", F.lit("date"), F.year(date))
        )
        return F.date_add(
            year_start,
            let(
                permuted, lambda new_ranks: new_ranks[0] * radices[1] + new_ranks[1]
            ).cast("int"),
        )

    return let(
        reformat_date(value, to_iso).try_cast("date"),
        lambda date: F.when(
            date.isNotNull(), reformat_date(permute_date(date).cast("string"), from_iso)
        ),
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving punctuation and the top-level domain. Mixed case is lowercased."""
    prefix, tld = (
        F.regexp_extract(F.lower(value), r"(.*)(\.\w+)", group) for group in (1, 2)
    )
    return _match_case(
        value,
        F.concat(cipher.permute_text(prefix, DIGITS_AND_LETTERS, F.lit("email")), tld),
    )


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a hexadecimal key or token, which must contain both digits and letters."""
    permuted = cipher.permute_text(F.lower(value), HEX_DIGITS, F.lit("secret"))
    return F.when(value.rlike(r"\d") & value.rlike(r"\D"), _match_case(value, permuted))


class PiiFormat(NamedTuple):
    """A kind of PII with its regex pattern and its pseudonym function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_YEAR_PATTERN = r"(?:19|20)\d\d"
# If two formats match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("secret", r"[0-9A-Fa-f]{32,128}", _pseudonymize_secret),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: \d{4}){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d",
        partial(_pseudonymize_date, to_iso="$1-$2-$3", from_iso="$1-$2-$3"),
    ),
    PiiFormat(
        "date",
        rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
        partial(_pseudonymize_date, to_iso="$3-$2-$1", from_iso="$3.$2.$1"),
    ),
    PiiFormat(
        "date",
        rf"\d\d/\d\d/{_YEAR_PATTERN}",
        partial(_pseudonymize_date, to_iso="$3-$1-$2", from_iso="$2/$3/$1"),
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip_address",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){1,4}",
        _pseudonymize_phone,
    ),
)
# A match must not be adjacent to a letter or digit, except that a date may be followed by an ISO time.
_PII_PATTERN = rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?:(?![A-Za-z0-9])|(?=T\d\d:))"


def _replace_pii(text: Column, key: str, inverse: bool) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a secret key.")
    cipher = FeistelCipher(hashlib.sha256(key.encode()).hexdigest(), inverse)

    def apply_format(value: Column, fmt: PiiFormat) -> Column:
        result = F.struct(
            fmt.pseudonym(value, cipher).alias("pseudonym"),
            F.lit(fmt.kind).alias("kind"),
        )
        return F.when(value.rlike(f"^(?:{fmt.pattern})$"), result)

    def rebuild_text(matches: Column, results: Column) -> Column:
        replacements = F.zip_with(
            results["pseudonym"],
            matches,
            lambda pseudonym, value: F.coalesce(pseudonym, value),
        )
        kinds = F.filter(results, lambda result: result["pseudonym"].isNotNull())[
            "kind"
        ]
        return F.struct(
            interleave(F.split(text, _PII_PATTERN), replacements).alias("text"),
            kinds.alias("kinds"),
        )

    def replace_matches(matches: Column) -> Column:
        results = F.transform(
            matches,
            lambda value: F.coalesce(
                *(apply_format(value, fmt) for fmt in PII_FORMATS)
            ),
        )
        return let(results, partial(rebuild_text, matches))

    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    # Fast path: every valid value contains a digit or an at sign, and most texts contain neither.
    return F.when(
        text.rlike("[0-9@]"), let(_extract_matches(text, _PII_PATTERN), replace_matches)
    ).otherwise(unchanged)


def pseudonymize_text(text: Column, key: str) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of the replaced values, in order.

    A null text stays null, with no kinds. Values that fail validation are left unchanged. Names and
    street addresses have no fixed format and are not detected.

    A value derived from the key appears in query plans. Set ``spark.sql.redaction.string.regex`` to
    ``feistel-key:\\w+`` to keep it out of the logs.
    """
    return _replace_pii(text, key, inverse=False)


def depseudonymize_text(text: Column, key: str) -> Column:
    """Restore the original values in a text that was pseudonymized with the same key."""
    return _replace_pii(text, key, inverse=True)["text"]


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_pseudonyms`` and their ``kinds`` for each input row."""
    pseudonymized = documents.select(
        "doc_id", pseudonymize_text(F.col("text"), key).alias("new")
    )
    return pseudonymized.select(
        "doc_id",
        "new.text",
        F.size("new.kinds").cast("long").alias("n_pseudonyms"),
        "new.kinds",
    )


def pseudonymized_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document with the key in ``spark.skyledger.pseudonyms.secret``, or the trial key if unset."""
    return pseudonymize(
        read_documents(spark, data_dir), spark.conf.get(SECRET_CONFIG_KEY, TRIAL_KEY)
    )
