"""ISBN normalization as a Spark column expression.

The key of a book is its 10-character ISBN: nine ASCII digits and a check
character (a digit or ``X``) whose weighted sum (weights 10 down to 1) is a
multiple of 11. Raw values are tidied first: white space and double quotes
are trimmed from both ends, hyphens and spaces are removed and letters are
upper-cased. A 13-digit ``978`` form whose ISBN-13 check digit is right
(weights alternating 1 and 3, sum a multiple of 10) becomes its 10-digit
form. Anything else that is not a valid 10-character ISBN gives NULL.

Everything is built from Spark SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One pass tidies a raw value: leading and trailing runs of white space or
# double quotes, and every inner white space or hyphen, are removed.
_TIDY = r'(?U)^[\s"]+|[\s"]+$|[\s\-]'
_TEN = r"\A[0-9]{9}[0-9X]\z"
_THIRTEEN = r"\A978[0-9]{10}\z"


def _weighted_digits(number: Column, digits: int, weight) -> Column:
    """Sum of weight(position) * digit over the ``digits`` decimal digits of ``number``, first one at 0.

    Whole-number arithmetic compiles to a few machine steps, where taking the
    characters of a text apart costs several times the rest of a scan.
    """
    total = F.lit(0).cast("long")
    for i in range(digits):
        total = total + F.floor(number / F.lit(10 ** (digits - 1 - i))) % 10 * weight(i)
    return total


def tidy_isbn(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, _TIDY, ""))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` (a one-element ``transform``)."""
    return F.get(F.transform(F.array(value), body), 0)


def _checked(key: Column) -> Column:
    last = F.substring(key, 10, 1)
    total = (_weighted_digits(F.substring(key, 1, 9).try_cast("long"), 9, lambda i: 10 - i)
             + F.when(last == "X", F.lit(10)).otherwise(last.try_cast("int")))
    return F.when(key.rlike(_TEN) & (total % 11 == 0), key)


def _candidate(s: Column) -> Column:
    core = F.substring(s, 4, 9)
    core_sum = _weighted_digits(core.try_cast("long"), 9, lambda i: 10 - i)
    check = F.pmod(F.lit(0) - core_sum, F.lit(11)).cast("int")
    check_char = F.substring(F.lit("0123456789X"), check + 1, 1)
    sum13 = _weighted_digits(s.try_cast("long"), 13, lambda i: 1 if i % 2 == 0 else 3)
    return F.when(s.rlike(_THIRTEEN) & (sum13 % 10 == 0), F.concat(core, check_char)).otherwise(s)


def isbn_key(col: Column | str) -> Column:
    """The valid 10-character ISBN key of a raw value, or NULL.

    A value that already is a valid key, as nearly all are, needs no tidying.
    For the others, the tidied text and the candidate key are each bound once,
    so the regular expression runs once per evaluation however many check-sum
    terms read it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(_checked(c), F.when(~F.coalesce(c.rlike(_TEN), F.lit(False)),
                                          _let(tidy_isbn(c), lambda s: _let(_candidate(s), _checked))))


def with_isbn_key(df: DataFrame, source: str = "isbn", out: str = "isbn_key") -> DataFrame:
    """Add column ``out`` holding the ISBN key of column ``source``."""
    return df.withColumn(out, isbn_key(source))
