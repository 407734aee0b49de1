"""Helpers for Spark SQL literals, identifiers and common expressions."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Strings are escaped, so they can safely come from input data."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Escape the brace to prevent Spark's ${name} variable substitution inside the string.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def sql_literals(values: Iterable[object]) -> str:
    """Render values as comma-separated literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name so that special characters are safe to use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert `{name: expression}` to aliased expressions for `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def safe_divide(numerator: str, denominator: str, smoothing: float = 0.0) -> str:
    """Compute `numerator / (denominator + smoothing)` as a double; null on division by zero."""
    return f"try_divide({numerator}, ({denominator}) + {smoothing!r}D)"


def round_to_cents(amount: str) -> str:
    """Round a dollar amount to cents so floating-point error does not affect comparisons.

    Uses `rint` because `round` would allocate a decimal per row.
    """
    return f"(rint({amount} * 100) / 100)"


def ceil_div(numerator: str, denominator: str) -> str:
    """Compute ceiling division of non-negative integers using exact arithmetic."""
    return f"((({numerator}) + ({denominator}) - 1) DIV ({denominator}))"
