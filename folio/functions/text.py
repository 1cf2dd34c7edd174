"""String helpers shared by the cleaning and feature jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java's UNICODE_CHARACTER_CLASS flag).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"
# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_trim(col: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def blank_to(col: Column | str, default: str) -> Column:
    """Trimmed value, or ``default`` when it is NULL or blank."""
    t = unicode_trim(col)
    return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)


def name_key(col: Column | str) -> Column:
    """Grouping key for a name: lower-cased, trimmed, inner white space runs collapsed."""
    return F.regexp_replace(unicode_trim(F.lower(_col(col))), _SPACE_RUN, " ")


def tokens(col: Column | str) -> Column:
    """Lower-cased letter-and-digit tokens of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(col)), F.lit(TOKEN_PATTERN), 0)
