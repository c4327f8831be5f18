"""Column helpers shared by every report: rounding, ratios and blank-aware sums.

All helpers return ``Column`` expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.

Rounding rule: money and ratios are rounded half away from zero on exact
decimals (``round`` of a ``DecimalType``), never on binary doubles, so that a
value such as 1.005 rounds the way an accountant expects.  Results are then
cast to ``double`` where a report publishes doubles.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sums and amounts as exact decimals, with room to scale them up before a division.
EXACT = DecimalType(30, 6)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: str | Column, precision: int = 38, scale: int = 10) -> Column:
    return col_(c).cast(DecimalType(precision, scale))


def round_double(c: str | Column, scale: int) -> Column:
    """Round a decimal or a double half away from zero and publish it as a double."""
    return F.round(col_(c), scale).cast("double")


def millions(c: str | Column, scale: int = 2) -> Column:
    """``round(x / 1e6, scale)`` as a double; the exact sum is rounded once, before the division."""
    return (F.round(col_(c), scale - 6) / F.lit(1_000_000)).cast("double")


def ratio(num: str | Column, den: str | Column, scale: int, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)``, half away from zero; NULL when ``den`` is 0 or NULL.

    A decimal quotient is itself rounded to a few places, and rounding it again
    can go the wrong way.  So this divides whole numbers: half a unit of the last
    place is added to the scaled numerator and the remainder is dropped.
    """
    n, d = col_(num).cast(EXACT), F.nullif(F.abs(col_(den).cast(EXACT)), F.lit(0))
    units = F.call_function("div", F.abs(n) * F.lit(2 * factor * 10**scale) + d, d * F.lit(2))
    sign = F.signum(n.cast("double")).cast("int") * F.signum(col_(den).cast("double")).cast("int")
    return (units * sign * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(28, scale))


def pct(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    """``round(100 * num / den, scale)``; NULL when ``den`` is 0 or NULL."""
    return ratio(num, den, scale, 100)


def pct_double(num: str | Column, den: str | Column, scale: int = 1) -> Column:
    return pct(num, den, scale).cast("double")


def div0(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when ``den`` is 0 or missing (the BLANK-safe divide)."""
    return F.coalesce(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), F.lit(0.0))


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; NULL when no row qualifies."""
    return F.sum(F.when(cond, col_(value)))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; a NULL condition counts as a miss."""
    return F.count(F.when(cond, F.lit(1)))


def blank_add(*cols: str | Column) -> Column:
    """Add terms where a NULL term counts 0; the result is NULL only if every term is NULL."""
    cs = [col_(c) for c in cols]
    total = None
    for c in cs:
        term = F.coalesce(c, F.lit(0))
        total = term if total is None else total + term
    all_null = None
    for c in cs:
        all_null = c.isNull() if all_null is None else (all_null & c.isNull())
    return F.when(all_null, F.lit(None)).otherwise(total)


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return col_(year).cast("int") * 12 + col_(month).cast("int") - 1


def year_month(year: str | Column, month: str | Column) -> Column:
    """``YYYY-MM`` label; NULL when either part is NULL."""
    y, m = col_(year).cast("int"), col_(month).cast("int")
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def date_from_key(key: str | Column) -> Column:
    """``yyyymmdd`` integer key to a date."""
    return F.to_date(col_(key).cast("string"), "yyyyMMdd")


def key_from_date(d: str | Column) -> Column:
    """Date to its ``yyyymmdd`` integer key."""
    return F.date_format(col_(d), "yyyyMMdd").cast("int")


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """CASE WHEN chain: the value of the first condition that holds."""
    out = None
    for cond, value in cases:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))
