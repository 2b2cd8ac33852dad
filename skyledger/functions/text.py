"""String helpers for deriving keys from names and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def city_key(city_query: Column) -> Column:
    """Normalize a user-entered city name by trimming and lowercasing it."""
    return F.lower(F.trim(city_query))


def base_name(path: Column) -> Column:
    """Return the last path component. Handles both separators because collectors run on Unix and Windows."""
    return F.substring_index(F.substring_index(path, "/", -1), "\\", -1)


def capitalise(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))
