"""Numeric column helpers: exact decimal rounding, negative zero, hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def no_negative_zero(col: Column | str) -> Column:
    """-0.0 becomes 0.0; every other value, NULL and NaN are unchanged."""
    return _col(col) + F.lit(0.0)


def round_exact(col: Column | str, digits: int = 2) -> Column:
    """Round a double to ``digits`` places from its exact binary value, halves to even.

    ``round``/``bround`` work on the decimal text of the double and disagree
    with correctly rounded results (for example 2.675 is stored below the
    midpoint). ``format_number`` rounds the exact binary value, so its text,
    with the grouping commas removed, is the correctly rounded number.
    Infinity and NaN become NULL.
    """
    c = _col(col)
    text = F.regexp_replace(F.format_number(c, digits), ",", "")
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, text.try_cast("double") + F.lit(0.0))


def md5_bucket(*parts: Column | str, seed: str = "42", modulo: int = 100) -> Column:
    """Stable bucket of a key: the first 8 hex digits of MD5('<seed>:<part>:...') mod ``modulo``.

    A row's bucket depends only on its key, never on other rows, order or
    partitioning, so splits built on it are reproducible anywhere.
    """
    text = F.concat_ws(":", F.lit(seed), *[_col(p).cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % modulo).cast("int")
