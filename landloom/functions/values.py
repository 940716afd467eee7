"""Helpers for handling missing values, trimming strings and parsing numbers.

The helpers take and return Spark SQL strings. Feature tables have hundreds of columns, and one
parsed expression per column is far cheaper to build than a tree of Column calls.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[ \t\r\n]"
# Possessive quantifiers keep matching linear on very long fields.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Placeholder for missing categorical values.
ABSENT = "Ausente"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a double literal that round-trips exactly. None and non-finite values become null."""
    if value is None or not math.isfinite(value):
        return "double(NULL)"
    return f"({float(value)!r}D)"


def constant(value, data_type: str) -> Column:
    """Embed a small nested constant, such as fitted centroids, as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def is_finite(value: str) -> str:
    """Build a predicate: true for finite numbers, false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Cast a value to double, mapping missing values (null, NaN or infinite) to null."""
    return f"if({is_finite(f'double({value})')}, double({value}), NULL)"


def clip_to_range(value: str, low: float, high: float) -> str:
    """Clip a value to [low, high], preserving nulls."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {double(low)}), {double(high)}))"


def trim_whitespace(text: str) -> str:
    """Strip spaces, tabs, CR and LF from both ends."""
    return f"btrim({text}, ' \t\r\n')"


def matches(text: str, pattern: str) -> str:
    """Build a predicate that tests whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def parse_number(text: str) -> str:
    """Parse a number with '.' as the decimal separator. Invalid or non-finite input yields null."""
    is_numeric = matches(
        text, f"{WHITESPACE_PATTERN}*+{NUMBER_PATTERN}{WHITESPACE_PATTERN}*+"
    )
    return f"if({is_numeric}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def category_or_placeholder(name: str) -> str:
    """Cast a categorical column to string, filling nulls with a column-specific placeholder."""
    return f"coalesce(string({name}), '{name}_{ABSENT}')"


def with_expressions(frame: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Add or replace multiple columns in a single projection."""
    columns = {name: quoted(name) for name in frame.columns} | expressions
    return frame.selectExpr(
        *[f"{sql} AS {quoted(name)}" for name, sql in columns.items()]
    )


def evaluate_once(frame: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns through a single-row generator to avoid re-evaluating them.

    Catalyst inlines a projected expression into every filter that references it. A generator
    prevents this, so parsing runs once per row, while filters on other columns are still
    pushed down to the scan.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return frame.selectExpr("*", f"inline(array(named_struct({fields})))")


HAS_COORDINATES = f"coalesce({is_finite('lon')} AND {is_finite('lat')}, false)"


def drop_missing_coordinates(frame: DataFrame) -> DataFrame:
    """Drop rows whose longitude or latitude is null or non-finite."""
    return frame.filter(f"{is_finite('lon')} AND {is_finite('lat')}")
