"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation.  Timestamps in the warehouse carry no zone
(``timestamp_ntz``); literals are built the same way so that comparisons
never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z95 = 1.959964  # two-sided 95% normal quantile used by the readouts
WHITE_SPACE = " \t\n\r\f\v"  # what surrounds free text and is trimmed off


def _text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def ts_lit(value) -> Column:
    """A zone-less timestamp literal from text or a ``datetime``."""
    return F.lit(_text(value)).cast(T.TimestampNTZType())


def date_lit(value) -> Column:
    """A date literal from text or a ``date``."""
    return F.lit(_text(value)[:10]).cast(T.DateType())


def date_or_today(value=None) -> Column:
    """A date literal, or the current date if there is no ``value``."""
    return F.current_date() if value is None else date_lit(value)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def round_half_up(num, den, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, as a double.

    Integer operands are divided as decimals so the single rounding step is
    exact (a double quotient such as 57/800 can land on either side of a
    half).  NULL when ``den`` is 0 or NULL.
    """
    n = col_of(num).cast(T.DecimalType(20, 0))
    d = col_of(den).cast(T.DecimalType(20, 0))
    q = F.when(d != 0, n / d)
    return F.round(q, scale).cast("double")


def week_start(day) -> Column:
    """Monday on or before ``day`` (a date or timestamp column)."""
    d = F.to_date(col_of(day))
    # dayofweek: Sunday = 1 ... Saturday = 7; Monday maps to 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def hours_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def minutes_between(start, end) -> Column:
    return micros_between(start, end) / F.lit(60_000_000.0)


def days_between(start, end) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(86_400_000_000.0)


def overlay_year_2000(day) -> Column:
    """The same month and day in year 2000 (a leap year, so 29 February fits)."""
    d = col_of(day)
    return F.make_date(F.lit(2000), F.month(d), F.dayofmonth(d))


def normal_interval(rate, n, z: float = Z95) -> tuple[Column, Column]:
    """Normal-approximation interval ``rate -/+ z * sqrt(rate (1 - rate) / n)``."""
    r = col_of(rate)
    half = F.lit(z) * F.sqrt(F.try_divide(r * (F.lit(1.0) - r), col_of(n).cast("double")))
    return r - half, r + half


@F.pandas_udf(T.DoubleType())
def _chi2_sf_1df(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erfc(math.sqrt(v / 2.0)) if pd.notna(v) and v >= 0 else float("nan"))


def chi_square_1df_pvalue(stat) -> Column:
    """Upper-tail probability of a chi-square variable with one degree of freedom.

    Spark has no built-in error function, so this one is evaluated in an
    Arrow-batched pandas function; it is only ever applied to aggregated
    rows (one per test), never to raw events.
    """
    return F.nanvl(_chi2_sf_1df(col_of(stat)), F.lit(None).cast("double"))
