"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading white space as a lenient float parser skips it: ASCII blanks and line
# breaks, no-break space, byte-order mark, Unicode space separators, line and
# paragraph separators.
LEADING_SPACE = r"^[\s\u00A0\uFEFF\p{Zs}\u2028\u2029]*"
# Longest numeric prefix after leading white space: sign, digits with an optional
# point (or a point and digits), optional exponent.
NUMBER_PREFIX = LEADING_SPACE + r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# The word Infinity, optionally signed, after leading white space.
INFINITY_PREFIX = LEADING_SPACE + r"([+-]?)Infinity"

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def is_finite(c: Column) -> Column:
    """True for numbers that are neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def null_if_not_finite(c: Column) -> Column:
    """NaN and +-infinity become null, which JSON can carry."""
    return F.when(is_finite(c), c)


def leading_number(text: Column) -> Column:
    """Parse the number spelled by the longest numeric prefix of ``text``.

    ``' 65.3%'`` gives 65.3, ``'2.810e+01x'`` 28.1, ``'.5'`` 0.5, ``'12.'`` 12,
    ``'1,5'`` 1, ``'0x1F'`` 0; a leading ``Infinity`` gives +-infinity; anything
    else gives NaN, the way a lenient float parser reads free text.
    """
    digits = F.regexp_extract(text, NUMBER_PREFIX, 1)
    sign = F.regexp_extract(text, INFINITY_PREFIX, 1)
    return (
        F.when(digits != "", digits.try_cast("double"))
        .when(text.rlike(INFINITY_PREFIX),
              F.when(sign == "-", F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(float("nan")))
    )


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, correctly, as Python's ``round`` does.

    The decimal result is the one nearest to the exact binary value of ``x``;
    exact ties go to the even neighbour. The scaled product ``x * 10**digits`` is
    computed together with its exact rounding error (Dekker's error-free product),
    so a product that lands on .5 only because of rounding is resolved by the
    sign of that error. Everything stays a JVM expression; NaN and infinity pass
    through unchanged.
    """
    if not 0 <= digits <= 8:
        raise ValueError("digits must lie in 0..8")
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    k = (
        F.when((p - fl) == 0.5,
               F.when(err > 0, fl + 1.0).when(err < 0, fl).otherwise(F.rint(p)))
        .otherwise(F.rint(p))
    )
    return F.when(is_finite(x), k / F.lit(scale)).otherwise(x)
