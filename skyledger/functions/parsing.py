"""Parse untrusted strings into typed values. Invalid values become null.

These functions take and return SQL expression strings. They are applied to dozens of columns at once,
and a single ``selectExpr`` is many times faster to build than the equivalent tree of ``Column`` objects.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

from skyledger import schemas

# A double represents every integer up to this value exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def as_double(expr: str) -> str:
    """Build SQL that parses a decimal number as a double.

    A plain cast also accepts 'NaN', 'inf' and Java literals such as '72F' or '0x1p3'. Java's double
    suffix is only valid after digits, so appending it rejects all of these except hexadecimals.
    """
    return f"if(contains(lower({expr}), 'x'), NULL, try_cast(trim({expr}) || 'd' AS double))"


def as_integer(expr: str, sql_type: str = "bigint") -> str:
    """Build SQL that parses an integer, such as '7200' or '7200.0'.

    The lambda ensures the string is parsed once. It also excludes a wide projection from whole-stage
    code generation, which would produce a single method too large for the JVM to compile.
    """
    decimal_cast = f"try_cast(try_cast({expr} AS decimal(38)) AS {sql_type})"
    integer_cast = f"if(abs(n) < {_MAX_EXACT_DOUBLE_INT}, try_cast(n AS {sql_type}), {decimal_cast})"
    return f"transform(array({as_double(expr)}), n -> if(n = rint(n), {integer_cast}, NULL))[0]"


def _as_timestamp(expr: str, separator: str, fraction_pattern: str) -> str:
    pattern = (
        rf"^(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.{fraction_pattern})?\z"
    )
    return f"if({expr} RLIKE r'{pattern}', try_cast({expr} AS timestamp_ntz), NULL)"


def as_iso_timestamp(expr: str) -> str:
    """Build SQL that parses ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds."""
    return _as_timestamp(expr, "T", r"\d+")


def as_type(expr: str, data_type: DataType) -> str:
    """Build SQL that parses a value as a string, numeric or timestamp ``data_type``.

    Timestamps must match ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits.
    """
    if data_type == schemas.STRING:
        return expr
    if data_type == schemas.DOUBLE:
        return as_double(expr)
    if data_type == schemas.TIMESTAMP:
        return _as_timestamp(expr, " ", r"\d{1,6}")
    return as_integer(expr, data_type.simpleString())
