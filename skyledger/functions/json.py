"""Strict JSON parsing and typed accessors for the parsed values.

Documents are parsed to ``variant``, which distinguishes a missing key, an explicit null and a
value of the wrong type. Spark's parsers stop after the first value and ignore trailing content, so
the text is parsed as ``[text, [checksum]]``: the checksum is the second element only if the text is
exactly one complete value.

For duplicate keys, the last value is kept. If parsing fails, it is retried once with oversized
parts truncated (see ``json_tokens``), so a document is never treated as corrupt because of size
alone. The parsing functions take a column name.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json_tokens import (
    MAX_NUMBER,
    split_json_array,
    let,
    truncate_to_limits,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_FIRST_LAST_CHAR_PATTERN = r'\[\]|\{\}|""|[-0-9][0-9]'
_WITH_CHECKSUM_SQL = "concat('[', attempt, ',[', string(xxhash64(attempt)), ']]')"
_PARSE_VALUE_SQL = let(
    "pair",
    f"try_parse_json({_WITH_CHECKSUM_SQL})",
    "if(try_variant_get(pair, '$[1][0]', 'bigint') = xxhash64(attempt), try_variant_get(pair, '$[0]'), NULL)",
)
_PARSE_ARRAY_SQL = let(
    "pair",
    f"from_json({_WITH_CHECKSUM_SQL}, 'array<array<variant>>', {_STRICT_JSON_OPTIONS})",
    "if(try_cast(get(get(pair, 1), 0) AS bigint) = xxhash64(attempt), get(pair, 0), NULL)",
)
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that predicate pushdown does not re-evaluate it in each filter."""
    return F.explode(F.array(value))


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session's parsers to keep the last value of a duplicate key. Spark has no per-call option."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_fallback(col_name: str, parse_sql: str, result_type: str) -> Column:
    """Evaluate ``parse_sql`` with ``attempt`` bound to the text, retrying with truncated text if it returns null."""
    allow_duplicate_keys(SparkSession.active())
    text = f"`{col_name}`"
    # Most parse failures are just incomplete documents, which are not worth retrying.
    first_last_chars = let(
        "bare", f"btrim({text}, ' \\t\\r\\n')", "left(bare, 1) || right(bare, 1)"
    )
    is_retryable = f"octet_length({text}) > {MAX_NUMBER} AND {first_last_chars} RLIKE r'{_FIRST_LAST_CHAR_PATTERN}'"
    attempt_sql = (
        f"if(reduced, if({is_retryable}, {truncate_to_limits(text)}, NULL), {text})"
    )
    merge_sql = f"(parsed, reduced) -> coalesce(parsed, {let('attempt', attempt_sql, parse_sql)})"
    return F.expr(
        f"aggregate(array(false, true), cast(NULL AS {result_type}), {merge_sql})"
    )


def parse_value(col_name: str) -> Column:
    """Parse a column to a variant, returning SQL null unless it is exactly one complete JSON value."""
    return _parse_with_fallback(col_name, _PARSE_VALUE_SQL, "variant")


def parse_object(col_name: str) -> Column:
    """Parse a column to a variant, returning SQL null unless it is exactly one complete JSON object."""
    return F.when(F.col(col_name).rlike(r"^\s*\{"), parse_value(col_name))


def parse_array(col_name: str) -> Column:
    """Parse a column to ``array<variant>``, returning null unless it is exactly one complete JSON array.

    Each element becomes a separate variant, so the variant size limit doesn't apply to the
    array as a whole.
    """
    return _parse_with_fallback(col_name, _PARSE_ARRAY_SQL, "array<variant>")


def parse_array_with_payloads(col_name: str) -> Column:
    """Like ``parse_array``, but return structs of the parsed ``record`` and its untruncated JSON ``payload``."""
    payloads = f"if(reduced, {split_json_array(f'`{col_name}`')}, transform(records, one -> to_json(one)))"
    fields = "'record', record, 'payload', payload"
    parse_sql = let(
        "records",
        _PARSE_ARRAY_SQL,
        f"zip_with(records, {payloads}, (record, payload) -> named_struct({fields}))",
    )
    return _parse_with_fallback(
        col_name, parse_sql, "array<struct<record: variant, payload: string>>"
    )


def get_json_type(compact_json: Column) -> Column:
    """Return the JSON type name of a value serialized by ``to_json``."""
    type_map = F.create_map(
        *(F.lit(x) for entry in _JSON_TYPE_BY_FIRST_CHAR.items() for x in entry)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(compact_json, 1, 1)), F.lit("number")
    )


def get_variant(document: Column, path: str) -> Column:
    """Return the variant at ``path``. The result is SQL null only if the path is missing."""
    return F.try_variant_get(document, path, "variant")


def get_object_map(document: Column, path: str) -> Column:
    """Return the object at ``path`` as ``map<string, variant>``, or null for any other type."""
    return F.try_variant_get(document, path, "map<string,variant>")


def get_string(document: Column, path: str) -> Column:
    """Return the string at ``path``, or null for any other type."""
    value = get_variant(document, path)
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def get_number(document: Column, path: str) -> Column:
    """Return the number at ``path``, or null for any other type, including numeric strings."""
    return F.to_json(get_variant(document, path)).try_cast("double")


def get_integer(document: Column, path: str) -> Column:
    """Return the integer at ``path``, or null for any other value."""
    return F.regexp_replace(
        F.to_json(get_variant(document, path)), r"\.0$", ""
    ).try_cast("bigint")


def upsert_members(text: Column, document: Column, **members: Column) -> Column:
    """Add or replace members in the JSON object ``text``, whose parsed form is ``document``.

    New members are spliced into the text. Serializing a variant is several times slower than
    parsing it, so only objects that already contain one of the members are reserialized.
    """
    updates = F.struct(*(value.alias(name) for name, value in members.items()))
    prefix = F.regexp_extract(text, r"(?s)^(.*\S)\s*\}", 1)
    separator = F.when(prefix.endswith("{"), "").otherwise(",")
    spliced_json = F.concat(prefix, separator, F.substr(F.to_json(updates), F.lit(2)))

    unchanged_members = F.map_filter(
        get_object_map(document, "$"), lambda name, _: ~name.isin(*members)
    )
    merged_json = F.to_json(
        F.map_concat(
            unchanged_members, get_object_map(F.to_variant_object(updates), "$")
        )
    )
    is_insert_only = F.coalesce(
        *(get_variant(document, f"$.{name}") for name in members)
    ).isNull()
    return F.when(is_insert_only, spliced_json).otherwise(merged_json)
