"""Exact rounding and safe ratios as Spark column expressions.

Two rounding conventions coexist in the reports:

* KPI tables work in binary floats and round half to even (``rint``), applied to
  the exact rational value of a mean or rate.
* Analytic views work in exact decimals and round half away from zero.

Decimal division in Spark keeps only a few fractional digits before rounding,
which moves ties, so every mean and rate here is computed from whole-number
numerators and denominators with an exact quotient and remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nonzero(den: Column) -> Column:
    """The denominator, or NULL when it is zero (so the result is NULL)."""
    return F.when(den != 0, den)


def _divmod_floor(num: Column, den: Column) -> tuple[Column, Column]:
    """Floor quotient and non-negative remainder of integral num / den, den > 0."""
    num = num.cast(WIDE)
    den = den.cast(WIDE)
    rem = F.pmod(num, den)
    quo = ((num - rem) / den).cast(WIDE)
    return quo, rem


def ratio_half_even(num: Column | str, den: Column | str) -> Column:
    """Integral num / den rounded to a whole number, ties to even (den >= 0).

    NULL when den is zero or NULL.
    """
    den = _nonzero(_col(den))
    quo, rem = _divmod_floor(_col(num), den)
    twice = rem * 2
    up = (twice > den) | ((twice == den) & (F.pmod(quo, F.lit(2)) == 1))
    return F.when(den.isNotNull(), quo + F.when(up, 1).otherwise(0))


def ratio_half_away(num: Column | str, den: Column | str) -> Column:
    """Integral num / den rounded to a whole number, ties away from zero.

    NULL when den is zero or NULL.
    """
    num = _col(num).cast(WIDE)
    den = _nonzero(_col(den)).cast(WIDE)
    sign = F.signum(num) * F.signum(den)
    a = F.abs(num)
    b = F.abs(den)
    quo, _ = _divmod_floor(a * 2 + b, b * 2)
    return (quo * sign.cast(WIDE)).cast(WIDE)


def scaled_half_even(num: Column | str, den: Column | str, places: int) -> Column:
    """num / den as a double rounded half to even to ``places`` decimals."""
    q = ratio_half_even(_col(num).cast(WIDE) * F.lit(10**places).cast(WIDE), den)
    return q.cast("double") / float(10**places)


def scaled_half_away(num: Column | str, den: Column | str, places: int,
                     num_scale: int = 0) -> Column:
    """num / den as decimal(38, places), rounded half away from zero.

    ``num`` holds an unscaled integer with ``num_scale`` implied decimals (for
    example cents with num_scale=2); ``den`` is an integral count or amount.
    """
    shift = places - num_scale
    if shift >= 0:
        n = _col(num).cast(WIDE) * F.lit(10**shift).cast(WIDE)
        d = _col(den)
    else:
        n = _col(num)
        d = _col(den).cast(WIDE) * F.lit(10 ** (-shift)).cast(WIDE)
    q = ratio_half_away(n, d)
    return (q.cast(f"decimal(38,{places})") / F.lit(10**places)).cast(f"decimal(38,{places})")


def unscaled(c: Column | str, scale: int) -> Column:
    """A decimal column as its unscaled whole number (e.g. 12.34 -> 1234 at scale 2)."""
    return (_col(c) * F.lit(10**scale)).cast(WIDE)


def rint_places(c: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals: rint(x * 10^p) / 10^p."""
    return F.rint(_col(c) * float(10**places)) / float(10**places)


def cents(c: Column | str) -> Column:
    """A money double already rounded to cents, as an exact whole number of cents."""
    return F.rint(_col(c) * 100.0).cast("decimal(20,0)")


def sum_money(c: Column | str) -> Column:
    """Sum of cent-rounded doubles, exact and independent of partitioning."""
    return F.sum(cents(c)).cast("double") / 100.0


def safe_div(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when den is zero or NULL (never raises under ANSI mode)."""
    return F.try_divide(_col(num), _col(den))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


# DuckDB spellings of the same exact rounding, for the reference SQL that
# states what the operators return. ``p`` and ``q`` are integer expressions.

def sql_half_even(p: str, q: str) -> str:
    """Integer p / q rounded half to even (NULL when q is 0)."""
    a, d = f"abs(({p})::BIGINT)", f"NULLIF(({q})::BIGINT, 0)"
    return (
        f"(sign(({p})::BIGINT) * CASE WHEN 2 * ({a} % {d}) > {d} "
        f"OR (2 * ({a} % {d}) = {d} AND ({a} // {d}) % 2 = 1) "
        f"THEN {a} // {d} + 1 ELSE {a} // {d} END)"
    )


def sql_half_away(p: str, q: str) -> str:
    """Integer p / q rounded half away from zero (NULL when q is 0)."""
    a, d = f"abs(({p})::BIGINT)", f"NULLIF(abs(({q})::BIGINT), 0)"
    return f"(sign(({p})::BIGINT) * sign(({q})::BIGINT) * ((2 * {a} + {d}) // (2 * {d})))"


def sql_money_sum(c: str) -> str:
    """Exact sum of cent-rounded doubles, as DOUBLE."""
    return f"(sum(round_even({c} * 100, 0)::BIGINT)::DOUBLE / 100)"
