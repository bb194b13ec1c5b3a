"""Column expressions for cleaning raw dump text and for exact rounding.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dumps write a missing value as this two-character marker.
MARKER = "\\N"

# Optional sign and digits, optionally followed by a fraction, with outer
# white space allowed: the shape of a "lenient integer".
_LENIENT_INT = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c) -> Column:
    """The text ``\\N`` becomes NULL; everything else is kept as is."""
    c = _col(c)
    return F.when(c == F.lit(MARKER), F.lit(None).cast("string")).otherwise(c)


def lenient_int(c) -> Column:
    """Integer part of a plain decimal text, else NULL.

    ``' 2004'`` gives 2004 and ``'1999.5'`` gives 1999; ``\\N``, ``abc``,
    ``19 87``, ``2012-01``, empty text and values outside the int range give
    NULL.  The integer part is cut out by regex before ``try_cast`` because a
    strict cast refuses a fraction.
    """
    c = _col(c)
    digits = F.regexp_extract(c, _LENIENT_INT, 1)
    return F.when(c.rlike(_LENIENT_INT), digits.try_cast("int"))


def flag_is_one(c) -> Column:
    """True only for the exact text ``'1'``; anything else, NULL included, is false."""
    return F.coalesce(_col(c) == F.lit("1"), F.lit(False))


def not_zero_flag(c) -> Column:
    """False only when the text reads as the number 0; ``\\N`` and NULL give true."""
    return F.coalesce(_col(c).try_cast("double") != F.lit(0.0), F.lit(True))


def surrogate_key(c) -> Column:
    """Lower-case hex MD5 of a name's UTF-8 text."""
    return F.md5(_col(c).cast("string"))


def explode_list(df: DataFrame, c: str, alias: str, drop_marker: bool = True) -> DataFrame:
    """One row per item of a comma list.

    The whole list is trimmed of outer spaces, then split on commas; items
    themselves are not trimmed.  A NULL list gives no row and, by default,
    items equal to the missing marker are dropped.
    """
    out = df.withColumn(alias, F.explode(F.split(F.trim(F.col(c)), ",")))
    if drop_marker:
        out = out.where(F.col(alias) != F.lit(MARKER))
    return out


def strip_list_text(c) -> Column:
    """Character-list text to plain text.

    Every ``[``, ``]`` and ``"`` is deleted and the result trimmed, so
    ``["A","B"]`` becomes ``A,B``; the missing marker becomes ``NOT DEFINED``.
    """
    c = _col(c)
    return F.when(c == F.lit(MARKER), F.lit("NOT DEFINED")).otherwise(
        F.trim(F.translate(c, '[]"', ""))
    )


def round_half_up(cents, count) -> Column:
    """Exact half-up rounding of ``cents / count`` to a whole cent, as a double.

    Both inputs are integral.  The quotient is formed on whole numbers, which
    avoids the double rounding a decimal or floating mean can make at a tie;
    halves round away from zero.  A zero or NULL count gives NULL.
    """
    s = _col(cents).cast("long")
    n = _col(count).cast("long")
    two_n = F.lit(2) * n
    num = F.lit(2) * F.abs(s) + n
    # the difference is a multiple of 2n, so the decimal quotient is exact
    q = ((num - F.pmod(num, two_n)).cast("decimal(38,0)") / two_n.cast("decimal(38,0)")).cast("long")
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, signed / F.lit(100.0))


def rounded_mean(decimal_col) -> Column:
    """Aggregate: mean of a two-decimal column, rounded half up to 2 places.

    The sum is taken exactly in cents; NULL values are ignored as ``avg``
    ignores them, and an empty group gives NULL.
    """
    c = _col(decimal_col)
    return round_half_up(F.sum((c * F.lit(100)).cast("long")), F.count(c))


def year_of(as_of) -> int:
    """Calendar year of an ``as_of`` date given as a date or ISO text."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of[:10])
    return as_of.year
