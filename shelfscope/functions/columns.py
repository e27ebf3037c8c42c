"""Column expressions shared by the operators.

Row filters used throughout:

* completed: ``status = 'COMPLETED'``
* valid: completed and ``total_amount > 0``
* loyal: ``loyalty_card`` true and a customer id that is neither NULL nor blank
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY38 = T.DecimalType(38, 2)


def value_now(one_row: DataFrame, type_name: str) -> Column:
    """The single value of a one-row, one-column aggregate, as a literal of ``type_name``.

    The aggregate runs right away and returns one value. Filters built on the
    literal are plain constants, so they reach the Parquet scan as pushed
    filters (row groups outside the window are skipped) and prune the
    partitions of a date-partitioned table, which a filter on a scalar
    subquery cannot do.
    """
    row = one_row.first()
    return F.lit(None if row is None else row[0]).cast(type_name)


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def completed(status: str = "status") -> Column:
    return F.col(status) == F.lit("COMPLETED")


def valid(status: str = "status", amount: str = "total_amount") -> Column:
    return completed(status) & (F.col(amount) > 0)


def present(col: str | Column = "customer_id") -> Column:
    """The value is neither NULL nor blank after trimming white space."""
    x = c(col)
    return x.isNotNull() & (trimmed(x) != F.lit(""))


def clean_id(col: str | Column = "customer_id") -> Column:
    """The id, or NULL when it is blank."""
    return F.when(present(col), c(col))


def loyal(card: str = "loyalty_card", customer: str = "customer_id") -> Column:
    return F.coalesce(F.col(card), F.lit(False)) & present(customer)


def money(x: Column) -> Column:
    """Sums of money as ``decimal(38,2)``."""
    return x.cast(MONEY38)


def trimmed(x: str | Column) -> Column:
    """Text without white space around it (``trim`` removes blanks only)."""
    return F.btrim(c(x), F.lit(" \t\n\r\x0b\x0c"))


def round_half_up(x: str | Column, places: int) -> Column:
    """Round half away from zero on the double value, never giving ``-0.0``.

    Engines disagree on ``round`` of doubles near a half; this expression is the
    same in Spark and in plain SQL, so reports agree to the last digit.
    """
    v = c(x).cast("double")
    scale = float(10 ** places)
    return F.signum(v) * F.floor(F.abs(v) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(c(num).cast("double"), c(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den``, multiplied first so that exact halves stay exact before rounding."""
    return ratio(F.lit(100.0) * c(num).cast("double"), den)


def iso_week(d: str | Column) -> Column:
    """ISO week label ``YYYY-Www`` from the ISO week-year (2024-12-30 is ``2025-W01``)."""
    x = c(d)
    return F.format_string("%04d-W%02d", F.extract(F.lit("YEAROFWEEK"), x), F.weekofyear(x))


def iso_week_monday(d: str | Column) -> Column:
    """The Monday that starts the ISO week holding the date."""
    x = c(d)
    return F.date_sub(x, (F.dayofweek(x) + F.lit(5)) % F.lit(7))


def month_start(d: str | Column) -> Column:
    return F.trunc(c(d), "month")


def quarter_start(d: str | Column) -> Column:
    return F.trunc(c(d), "quarter")


def month_label(d: str | Column) -> Column:
    return F.date_format(c(d), "yyyy-MM")


def months_apart(start_month: str | Column, end_month: str | Column) -> Column:
    """Whole calendar months between two dates (Feb 10 to Mar 5 is 1)."""
    a, b = c(start_month), c(end_month)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c(ts)) / F.lit(86_400_000_000)).cast("int"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(c(later), c(earlier)).cast("int")


def money_mean(total: str | Column, count: str | Column) -> Column:
    """``total / count`` in decimal arithmetic (exact to 6 places), then as double.

    Dividing the doubles instead can land just under a half cent and round
    the wrong way.
    """
    return F.try_divide(c(total).cast(MONEY38), c(count).cast("decimal(38,0)")).cast("double")
