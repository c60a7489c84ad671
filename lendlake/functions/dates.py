"""Date, clock and fine expressions.

The report clock is a parameter (``as_of``), never the wall clock, so a
report can be re-run and gives the same rows.  Day counts use Spark's
two-argument ``datediff`` (calendar days); fines are exact decimals.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Loan period, in days: day 30 is on time, day 31 is one day overdue.
LOAN_DAYS = 30
#: Fine per overdue day.
DAILY_FINE = Decimal("0.50")
#: Report date of the library's reports.
REPORT_AS_OF = dt.date(2024, 7, 1)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def age_days(issued_date: Column | str, as_of: dt.date | str | Column) -> Column:
    """Days from ``issued_date`` to ``as_of``."""
    end = as_of if isinstance(as_of, Column) else date_lit(as_of)
    return F.datediff(end, F.col(issued_date) if isinstance(issued_date, str) else issued_date)


def overdue_cutoff(as_of: dt.date | str, loan_days: int = LOAN_DAYS) -> dt.date:
    """Loans issued strictly before this date are more than ``loan_days`` old.

    Written as a plain date so the comparison on ``issued_date`` is pushed
    down to the Parquet scan.
    """
    return as_date(as_of) - dt.timedelta(days=loan_days)


def fine_amount(days_overdue: Column, daily_fine: Decimal = DAILY_FINE) -> Column:
    """``days_overdue * daily_fine`` as an exact decimal."""
    return days_overdue.cast("decimal(10,0)") * F.lit(daily_fine).cast("decimal(4,2)")


def money_total(value: Column) -> Column:
    """Sum of money values, typed ``decimal(38,2)`` (null when all are null)."""
    return F.sum(value).cast("decimal(38,2)")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(
        F.floor(F.unix_micros(col) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def month_start(d: Column | str) -> Column:
    col = F.col(d) if isinstance(d, str) else d
    return F.trunc(col, "month")
