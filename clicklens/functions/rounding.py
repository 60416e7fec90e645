"""Exact half-up rounding of ratios and their plain decimal text.

The rate is rounded from the true fraction a/b, not from a binary double, so
results agree across engines: round_half_up(a/b, 5) = ((2·10^5·a + b) div 2b) / 10^5.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

RATE_SCALE = 100000  # five decimal places


def scaled_rate(num: Column, den: Column, scale: int = RATE_SCALE) -> Column:
    """round_half_up(num / den) × scale as an exact long; 0 when either count is 0."""
    num, den = num.cast("long"), den.cast("long")
    quotient = F.call_function("div", F.lit(2 * scale) * num + den, F.lit(2) * den)
    return F.when((num == 0) | (den == 0), F.lit(0).cast("long")).otherwise(quotient)


def rate_value(num: Column, den: Column, scale: int = RATE_SCALE) -> Column:
    return scaled_rate(num, den, scale) / F.lit(float(scale))


def rate_text(num: Column, den: Column, scale: int = RATE_SCALE) -> Column:
    """Plain decimal text of the rounded rate: no exponent, trailing zeros dropped, at least one decimal."""
    digits = len(str(scale)) - 1
    scaled = scaled_rate(num, den, scale)
    whole = F.call_function("div", scaled, F.lit(scale)).cast("string")
    frac = F.regexp_replace(F.lpad(F.pmod(scaled, F.lit(scale)).cast("string"), digits, "0"), "0+$", "")
    return F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
