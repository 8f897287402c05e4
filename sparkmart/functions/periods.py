"""Calendar helpers: settlement periods, month windows and day windows.

Dates given as ``as_of`` are plain Python dates computed once on the Spark
driver, so every bound reaches the plan as a literal that Catalyst folds and
pushes down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal from 'YYYY-MM-DD HH:MM:SS[.ffffff]' text."""
    return F.lit(text).cast("timestamp_ntz")


def month_start(as_of, months_back: int) -> dt.date:
    """First day of the month ``months_back`` months before ``as_of``."""
    day = as_date(as_of)
    index = day.year * 12 + (day.month - 1) - months_back
    return dt.date(index // 12, index % 12 + 1, 1)


def with_period(df: DataFrame, ts: str = "order_ts") -> DataFrame:
    """Settlement year and month taken from the order time."""
    return df.withColumn("settlement_year", F.year(ts)).withColumn("settlement_month", F.month(ts))


def trailing_months(df: DataFrame, as_of, months: int = 2, ts: str = "order_ts",
                    partition_col: str | None = None) -> DataFrame:
    """Rows from the first day of the month ``months`` back onward; no upper bound.

    ``partition_col`` names a month-start date column the table is partitioned
    by, so the same bound also prunes whole partitions.
    """
    start = month_start(as_of, months)
    out = df.where(F.col(ts) >= ts_literal(f"{start} 00:00:00"))
    if partition_col:
        out = out.where(F.col(partition_col) >= F.lit(start))
    return out


def day_bounds(as_of, days_back: int) -> tuple[str, str]:
    """Midnight ``days_back`` days before ``as_of`` and the last second of the day before it."""
    day = as_date(as_of)
    start = day - dt.timedelta(days=days_back)
    end = day - dt.timedelta(days=1)
    return f"{start} 00:00:00", f"{end} 23:59:59"


def midnight_before(as_of, days_back: int) -> str:
    return f"{as_date(as_of) - dt.timedelta(days=days_back)} 00:00:00"


def period_index(year: Column, month: Column) -> Column:
    """Months since year 0, so periods compare as one integer."""
    return year * 12 + month


def period_label(ts: Column) -> Column:
    """The month of a time as text, ``YYYY-MM``."""
    return F.date_format(ts, "yyyy-MM")


def periods_before(df: DataFrame, first_month, year: str = "settlement_year",
                   month: str = "settlement_month") -> DataFrame:
    """Rows whose settlement period is not ``first_month`` or later; rows without a period are kept."""
    first = as_date(first_month)
    later = period_index(F.col(year), F.col(month)) >= F.lit(first.year * 12 + first.month)
    return df.where(~F.coalesce(later, F.lit(False)))


def extraction_window(df: DataFrame, as_of, mark: str | None = None, lookback_days: int = 7,
                      ts: str = "order_ts") -> DataFrame:
    """Rows a first feed extraction takes: ``start <= ts < midnight of as_of``.

    Without a saved mark the start is midnight ``lookback_days`` before
    ``as_of``; with one, it is the mark cut to whole seconds.
    """
    if mark is None:
        start = ts_literal(midnight_before(as_of, lookback_days))
    else:
        start = F.date_trunc("second", ts_literal(mark)).cast("timestamp_ntz")
    end = ts_literal(f"{as_date(as_of)} 00:00:00")
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))
