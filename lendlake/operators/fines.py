"""Overdue loans and fines.

A loan is *open* when no return row names it (an undated return still counts
as a return).  An open loan older than the loan period is overdue; its fine
is ``(age - 30) * 0.50`` for every day past the period, with no cap.

Plan shape: the age cut-off is a plain date comparison on ``issued_date``,
so it reaches the Parquet scan; open loans come from a ``left_anti`` join of
loans and returns on ``issued_id`` (a fact-to-fact shuffle join on the loan
key that the loan de-duplication already partitions by); the per-member
totals are a partial aggregate before the shuffle on ``member_id``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import (
    DAILY_FINE,
    LOAN_DAYS,
    REPORT_AS_OF,
    age_days,
    date_lit,
    fine_amount,
    money_total,
    overdue_cutoff,
)
from lendlake.sources.tables import Library


def open_loans(lib: Library) -> DataFrame:
    """Distinct loans that no return row names."""
    returned = lib.returns.select("issued_id").where(F.col("issued_id").isNotNull())
    return lib.loans.join(returned, "issued_id", "left_anti")


def overdue_open_loans(
    lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Open loans older than ``loan_days`` at ``as_of``, with days overdue and fine."""
    cutoff = overdue_cutoff(as_of, loan_days)
    days_over = age_days("issued_date", as_of) - F.lit(loan_days)
    loans = lib.loans_where(F.col("issued_date") < F.lit(cutoff))
    returned = lib.returns.select("issued_id").where(F.col("issued_id").isNotNull())
    return (
        loans.join(returned, "issued_id", "left_anti")
        .withColumn("days_overdue", days_over)
        .withColumn("fine", fine_amount(F.col("days_overdue"), daily_fine))
    )


def overdue_fines(
    lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Per member: number of overdue open loans and their total fine.

    Only loans of a known member count.  Columns: member_id,
    number_of_overdue_books, total_fines (decimal(38,2)).
    """
    overdue = overdue_open_loans(lib, as_of, loan_days, daily_fine)
    members = lib.members.select(F.col("member_id")).where(F.col("member_id").isNotNull())
    per_member = overdue.groupBy(F.col("issued_member_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("number_of_overdue_books"),
        money_total(F.col("fine")).alias("total_fines"),
    )
    # Aggregate first, then keep known members: the semi join sees one row per
    # borrower instead of one per loan.
    return per_member.join(members.distinct(), "member_id", "left_semi")


def member_fine_summary(
    lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """The fines table plus each fined member's total number of loans.

    The loan count is one grouped count over all distinct loans, joined to the
    (much smaller) fines table on the member key.
    """
    fined = overdue_fines(lib, as_of, loan_days, daily_fine)
    issued = lib.loans.groupBy(F.col("issued_member_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("books_issued")
    )
    return fined.join(issued, "member_id").select(
        "member_id", "number_of_overdue_books", "total_fines", "books_issued"
    )


def top_members_by_fines(lib: Library, as_of: dt.date | str = REPORT_AS_OF, k: int = 5) -> DataFrame:
    """The ``k`` members owing most (ties by lower member_id), ranked from 1."""
    order = [F.desc("total_fines"), F.asc("member_id")]
    top = overdue_fines(lib, as_of).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "member_id", "total_fines"
    )


def overdue_share(lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS) -> DataFrame:
    """All distinct loans split into ``overdue`` (open and past the period) and
    ``on_time``, with counts and percentage of all loans."""
    returned = (
        lib.returns.select("issued_id").where(F.col("issued_id").isNotNull()).distinct()
        .withColumn("has_return", F.lit(True))
    )
    cutoff = overdue_cutoff(as_of, loan_days)
    bucket = F.when(
        F.col("has_return").isNull() & (F.col("issued_date") < F.lit(cutoff)), F.lit("overdue")
    ).otherwise(F.lit("on_time"))
    counts = (
        lib.loans.select("issued_id", "issued_date")
        .join(returned, "issued_id", "left")
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("loan_count"))
    )
    # At most two rows: the total over the whole (tiny) aggregate is cheap.
    total = F.sum("loan_count").over(Window.partitionBy())
    return counts.select(
        "bucket", "loan_count", (F.lit(100.0) * F.col("loan_count") / total).alias("loan_pct")
    )


OVERDUE_SHARE_SQL = """
WITH l AS (
  SELECT CASE WHEN r.issued_id IS NULL AND (DATE '2024-07-01' - i.issued_date) > 30
              THEN 'overdue' ELSE 'on_time' END AS bucket
  FROM (SELECT DISTINCT * FROM issued_status) i
  LEFT JOIN (SELECT DISTINCT issued_id FROM return_status) r ON r.issued_id = i.issued_id
)
SELECT bucket, COUNT(*) AS loan_count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS loan_pct
FROM l GROUP BY bucket
"""


def member_overdue_history(
    lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Each member's overdue episodes: runs of days on which a loan of theirs was overdue.

    A loan is overdue from the day after its period up to its first dated
    return, or up to ``as_of`` if no return names it.  Loans with undated
    returns alone have no known end and are left out.  ``fine`` adds up all
    overdue loans of each day.

    Loans are first combined by member and first overdue day.  What is sorted
    for a member is bounded by the calendar, however many loans there are.
    """
    returned = lib.returns.where(F.col("issued_id").isNotNull()).groupBy("issued_id").agg(
        F.min("return_date").alias("returned"), F.lit(True).alias("named"))
    known = lib.members.select(F.col("member_id").alias("issued_member_id")).distinct()
    late = (
        lib.loans.select("issued_id", "issued_member_id", "issued_date")
        .join(returned, "issued_id", "left").join(known, "issued_member_id", "left_semi")
        .select(
            F.col("issued_member_id").alias("member_id"), F.date_add("issued_date", loan_days + 1).alias("start_date"),
            F.when(F.col("named"), F.col("returned")).otherwise(date_lit(as_of)).alias("end_date"))
        .where(F.col("end_date") >= F.col("start_date"))
    )
    starts = late.groupBy("member_id", "start_date").agg(
        F.max("end_date").alias("end_date"),
        F.sum(F.datediff("end_date", "start_date").cast("long") + 1).cast("decimal(20,0)").alias("loan_days"))
    by_day = Window.partitionBy("member_id").orderBy("start_date")
    before = F.max("end_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start_date") > F.date_add("before", 1), F.lit(True)).cast("int")
    episodes = starts.withColumn("before", before).withColumn("opens", opens).withColumn("episode", F.sum("opens").over(by_day))
    return episodes.groupBy("member_id", "episode").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("loan_days").alias("loan_days"),
    ).select(
        "member_id", "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"),
        (F.col("loan_days") * F.lit(daily_fine).cast("decimal(4,2)")).cast("decimal(38,2)").alias("fine"))
