"""Rounding rules and reader-facing number text.

Two rounding rules are in use and they differ on values such as 2.675:

* ``round_exact`` rounds the exact binary value to the nearest decimal (2.675 is
  stored just below 2.675, so it gives 2.67). It is used for logged flag values.
* ``round_half_even_scaled`` multiplies by 10^d, rounds half to even and divides
  back (2.675 * 100 rounds to exactly 267.5 in floating point, which gives 2.68).
  It is used for totals.

Number text uses Java ``DecimalFormat`` patterns through ``format_number``,
which round the exact binary value half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(c: Column, pattern: str) -> Column:
    return F.call_function("format_number", c, F.lit(pattern))


def round_exact(c: Column, decimals: int) -> Column:
    """Nearest decimal of the exact binary value, ties to even.

    Only values close to a tie, or so large that scaling loses the tie, are
    written out as text; scaling rounds all others to the same decimal.
    """
    scale = F.lit(float(10**decimals))
    scaled = c * scale
    whole = F.rint(scaled)
    clear = (F.abs(scaled) < F.lit(2.0**40)) & (F.abs(F.abs(scaled - whole) - F.lit(0.5)) > F.lit(1e-3))
    return F.when(clear, whole / scale).otherwise(fixed(c, decimals).cast("double"))


def round_half_even_scaled(c: Column, decimals: int) -> Column:
    """``rint(x * 10^d) / 10^d``; adds 0.0 so that -0.0 reads as 0.0."""
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def fixed(c: Column, decimals: int) -> Column:
    """Plain text with a fixed number of decimals, no grouping."""
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return _pattern(c, pattern)


def grouped(c: Column, decimals: int = 0) -> Column:
    """Text with ',' thousands separators and a fixed number of decimals."""
    pattern = "#,##0" if decimals == 0 else "#,##0." + "0" * decimals
    return _pattern(c, pattern)


def signed_grouped(c: Column, decimals: int = 0) -> Column:
    """Grouped text that always carries a sign, e.g. '+1,234' or '-0.5'."""
    body = "#,##0" if decimals == 0 else "#,##0." + "0" * decimals
    return _pattern(c, f"+{body};-{body}")


def signed_fixed(c: Column, decimals: int) -> Column:
    body = "0" if decimals == 0 else "0." + "0" * decimals
    return _pattern(c, f"+{body};-{body}")


def pounds_compact(c: Column) -> Column:
    """'£1.23M' from one million up, else '£1,234'; always of the absolute value."""
    a = F.abs(c)
    return F.when(
        a >= F.lit(1_000_000.0),
        F.concat(F.lit("£"), fixed(a / F.lit(1e6), 2), F.lit("M")),
    ).otherwise(F.concat(F.lit("£"), grouped(a, 0)))


def compact_number(c: Column) -> Column:
    """Browser style: '1.23M' from a million, '1.2k' from a thousand, else whole; 'N/A' for null."""
    a = F.abs(c)
    return (
        F.when(c.isNull(), F.lit("N/A"))
        .when(a >= F.lit(1e6), F.concat(fixed(c / F.lit(1e6), 2), F.lit("M")))
        .when(a >= F.lit(1e3), F.concat(fixed(c / F.lit(1e3), 1), F.lit("k")))
        .otherwise(fixed(c, 0))
    )
