"""Circulation analytics: durations, popularity, cohorts, workloads, ledgers.

Scale notes:

* Exact percentiles are computed from per-(group, value) counts - a partial
  aggregate whose output is bounded by the number of distinct day counts -
  followed by a running sum over those few distinct values per group, so no
  group's raw values are ever gathered in one place.
* Top-k per group and "next loan of the same book" use the split-then-merge
  helpers of :mod:`lendlake.functions.grouping`.
* Per-day series (outstanding fines) are built from start/stop events per
  loan and a prefix sum over the days, so every loan contributes two rows
  whatever the length of the period.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import (
    DAILY_FINE,
    LOAN_DAYS,
    REPORT_AS_OF,
    age_days,
    as_date,
    fine_amount,
    money_total,
    month_start,
    overdue_cutoff,
)
from lendlake.functions.grouping import top_k_per_group, with_next_in_sequence
from lendlake.functions.pairs import frequent_pairs, number_keys
from lendlake.functions.text import normal_text
from lendlake.sources.tables import Library

# ---------------------------------------------------------------------------
# Shared lookups
# ---------------------------------------------------------------------------


def first_returns(lib: Library) -> DataFrame:
    """Per loan id: number of return rows and earliest non-null return date."""
    return (
        lib.returns.where(F.col("issued_id").isNotNull())
        .groupBy("issued_id")
        .agg(F.count(F.lit(1)).alias("return_count"), F.min("return_date").alias("first_return_date"))
    )


def single_row_lookup(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Per key, the row's values when the key is held by exactly one distinct
    row (all columns compared), else nulls: an ambiguous key names no single
    value."""
    return (
        df.distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(v).alias(v) for v in values])
        .select(key, *[F.when(F.col("_n") == 1, F.col(v)).alias(v) for v in values])
    )


def loan_branches(lib: Library) -> DataFrame:
    """Employee id -> branch_id (null for an employee held by differing rows)."""
    return single_row_lookup(lib.employees, "emp_id", ["branch_id"])


def days_kept(lib: Library) -> DataFrame:
    """Distinct loans with a dated return: days from issue to the earliest
    non-null return date (negative values kept)."""
    firsts = first_returns(lib).where(F.col("first_return_date").isNotNull())
    return lib.loans.join(firsts, "issued_id").withColumn(
        "days_kept", F.datediff("first_return_date", "issued_date")
    )


# ---------------------------------------------------------------------------
# Loan durations
# ---------------------------------------------------------------------------


def nearest_rank_percentiles(
    df: DataFrame, group_cols: list[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Exact nearest-rank percentiles: for each ``name -> p`` the smallest value
    ``v`` with at least ``p`` percent of the group's values ``<= v``.

    Counts per (group, value) come from a partial aggregate; the running sum
    runs over the distinct values of a group only.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    ranked = counts.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name)
        for name, p in percents.items()
    ]
    return ranked.groupBy(*group_cols).agg(F.sum("_c").alias("loans"), *aggs)


def loan_duration_percentiles(lib: Library) -> DataFrame:
    """Exact median and 90th percentile of days kept per book category."""
    categories = single_row_lookup(lib.books, "isbn", ["category"]).withColumnRenamed(
        "isbn", "issued_book_isbn"
    )
    kept = days_kept(lib).join(categories, "issued_book_isbn", "left")
    return nearest_rank_percentiles(kept, ["category"], "days_kept", {"p50_days": 50, "p90_days": 90}).select(
        "category", F.col("loans").cast("bigint").alias("loans"),
        F.col("p50_days").cast("int").alias("p50_days"), F.col("p90_days").cast("int").alias("p90_days"),
    )


_DAYS_KEPT_SQL = """
kept AS (
  SELECT l.issued_id, l.issued_book_isbn, l.issued_emp_id,
         CAST(r.first_return - l.issued_date AS INT) AS days_kept
  FROM (SELECT DISTINCT * FROM issued_status) l
  JOIN (SELECT issued_id, MIN(return_date) AS first_return FROM return_status
        WHERE issued_id IS NOT NULL GROUP BY issued_id) r ON r.issued_id = l.issued_id
  WHERE r.first_return IS NOT NULL
)"""

LOAN_DURATION_PERCENTILES_SQL = f"""
WITH {_DAYS_KEPT_SQL},
cat AS (
  SELECT isbn, CASE WHEN COUNT(*) = 1 THEN MIN(category) END AS category
  FROM (SELECT DISTINCT * FROM books) GROUP BY isbn
),
v AS (
  SELECT c.category, k.days_kept,
         ROW_NUMBER() OVER (PARTITION BY c.category ORDER BY k.days_kept) AS rn,
         COUNT(*) OVER (PARTITION BY c.category) AS n
  FROM kept k LEFT JOIN cat c ON c.isbn = k.issued_book_isbn
)
SELECT category, n AS loans,
       CAST(MIN(CASE WHEN rn * 100 >= n * 50 THEN days_kept END) AS INT) AS p50_days,
       CAST(MIN(CASE WHEN rn * 100 >= n * 90 THEN days_kept END) AS INT) AS p90_days
FROM v GROUP BY category, n
"""


def approx_loan_duration_quantiles(lib: Library, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of days kept per branch.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1/accuracy``) and merges sketches across partitions, so its
    memory does not grow with the data.
    """
    kept = days_kept(lib).join(
        loan_branches(lib).withColumnRenamed("emp_id", "issued_emp_id"), "issued_emp_id", "left"
    )
    q = F.percentile_approx("days_kept", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        kept.groupBy("branch_id")
        .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
        .select(
            "branch_id", "loans",
            *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["q25_days", "q50_days", "q75_days", "q99_days"])],
        )
    )


def approx_distinct_borrowers(lib: Library, rsd: float = 0.01) -> DataFrame:
    """Loans (exact) and distinct borrowers (HyperLogLog++ estimate) per branch and month."""
    loans = lib.loans.join(
        loan_branches(lib).withColumnRenamed("emp_id", "issued_emp_id"), "issued_emp_id", "left"
    )
    return loans.groupBy("branch_id", month_start("issued_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.approx_count_distinct("issued_member_id", rsd).alias("borrowers"),
    )


# ---------------------------------------------------------------------------
# Popularity and turnaround
# ---------------------------------------------------------------------------


def popular_books_per_category(lib: Library, k: int = 10) -> DataFrame:
    """The ``k`` most-lent ISBNs of each category (ties by lower ISBN)."""
    per_isbn = (
        lib.loans.select("issued_book_isbn")
        .join(lib.catalog.select(F.col("isbn").alias("issued_book_isbn"), "category"), "issued_book_isbn")
        .groupBy("category", F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    top = top_k_per_group(
        per_isbn, ["category"], [F.desc("loans"), F.asc("isbn")], k, split_col="isbn"
    )
    titles = lib.books.groupBy("isbn").agg(F.min("book_title").alias("book_title"))
    return top.join(titles, "isbn", "left").select(
        "category", F.col("rank").cast("int").alias("rank"), "isbn", "book_title", "loans"
    )


POPULAR_BOOKS_PER_CATEGORY_SQL = """
WITH j AS (
  SELECT b.category, b.isbn, COUNT(*) AS loans
  FROM (SELECT DISTINCT * FROM issued_status) l
  JOIN (SELECT DISTINCT * FROM books) b ON b.isbn = l.issued_book_isbn
  GROUP BY b.category, b.isbn
),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY loans DESC, isbn) AS rank FROM j
)
SELECT r.category, CAST(r.rank AS INT) AS rank, r.isbn, t.book_title, r.loans
FROM r JOIN (SELECT isbn, MIN(book_title) AS book_title FROM books GROUP BY isbn) t ON t.isbn = r.isbn
WHERE r.rank <= 10
"""


def book_turnaround_times(lib: Library) -> DataFrame:
    """Days from a loan's first dated return to the next loan of the same ISBN.

    Loans of a book are scanned in (issued_date, issued_id) order per issue
    quarter, so a book that is lent very often spreads over many tasks, while
    the summary that links the quarters stays small next to the loans.
    """
    loans = lib.loans_where(F.col("issued_book_isbn").isNotNull()).select(
        "issued_id", "issued_book_isbn", "issued_date",
        F.trunc("issued_date", "quarter").alias("_bucket"), F.struct("issued_date", "issued_id").alias("place"),
    )
    with_next = with_next_in_sequence(
        loans, "issued_book_isbn", "_bucket", "place", ["issued_id", "issued_date"]
    ).where(F.col("next_issued_id").isNotNull())
    firsts = first_returns(lib).where(F.col("first_return_date").isNotNull())
    return with_next.join(firsts, "issued_id").select(
        F.col("issued_book_isbn").alias("isbn"),
        "issued_id",
        "next_issued_id",
        F.col("first_return_date").alias("return_date"),
        F.datediff("next_issued_date", "first_return_date").alias("gap_days"),
    )


BOOK_TURNAROUND_TIMES_SQL = """
WITH l AS (
  SELECT issued_id, issued_book_isbn, issued_date,
         LEAD(issued_id) OVER (PARTITION BY issued_book_isbn ORDER BY issued_date, issued_id) AS next_id,
         LEAD(issued_date) OVER (PARTITION BY issued_book_isbn ORDER BY issued_date, issued_id) AS next_date
  FROM (SELECT DISTINCT * FROM issued_status) WHERE issued_book_isbn IS NOT NULL
),
r AS (SELECT issued_id, MIN(return_date) AS d FROM return_status GROUP BY issued_id)
SELECT l.issued_book_isbn AS isbn, l.issued_id, l.next_id AS next_issued_id, r.d AS return_date,
       CAST(l.next_date - r.d AS INT) AS gap_days
FROM l JOIN r ON r.issued_id = l.issued_id
WHERE l.next_id IS NOT NULL AND r.d IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Fines over time and by age
# ---------------------------------------------------------------------------


def daily_outstanding_fines(
    lib: Library,
    start: dt.date | str = dt.date(2024, 6, 1),
    end: dt.date | str = dt.date(2024, 6, 30),
    loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """For each day ``d`` of ``[start, end]``: loans overdue as of ``d`` (older
    than the period, no return dated on or before ``d``) and their fines.

    A loan is overdue on the days ``issued_date + loan_days + 1`` up to the day
    before its first dated return.  Each loan contributes a start and a stop
    event carrying ``+1/-1`` and ``+/-issued_date``; prefix sums over the days
    give the count and the sum of issue dates, from which the total fine
    ``daily_fine * (count * (d - loan_days) - sum(issued_date))`` follows
    exactly.
    """
    start_d, end_d = as_date(start), as_date(end)
    firsts = first_returns(lib).select("issued_id", "first_return_date")
    issued_num = F.unix_date("issued_date").cast("bigint")
    spans = (
        lib.loans_where(F.col("issued_date") < F.lit(end_d - dt.timedelta(days=loan_days)))
        .select("issued_id", "issued_date")
        .join(firsts, "issued_id", "left")
        .select(
            issued_num.alias("n"),
            F.greatest(F.date_add("issued_date", loan_days + 1), F.lit(start_d)).alias("s"),
            F.least(F.date_sub("first_return_date", 1), F.lit(end_d)).alias("e_raw"),
        )
        .select("n", "s", F.coalesce("e_raw", F.lit(end_d)).alias("e"))
        .where(F.col("s") <= F.col("e"))
    )
    events = spans.select(
        F.explode(F.array(
            F.struct(F.col("s").alias("day"), F.lit(1).alias("dc"), F.col("n").alias("dn")),
            F.struct(F.date_add("e", 1).alias("day"), F.lit(-1).alias("dc"), (-F.col("n")).alias("dn")),
        )).alias("ev")
    ).select("ev.*")
    deltas = events.groupBy("day").agg(F.sum("dc").alias("dc"), F.sum("dn").alias("dn"))
    spark = lib.loans.sparkSession
    days = spark.range((end_d - start_d).days + 1).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("day")
    )
    # At most (end - start + 2) rows: the running sum over days is tiny.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    series = (
        days.join(deltas, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("dc", F.lit(0))).over(running).alias("cnt"),
            F.sum(F.coalesce("dn", F.lit(0))).over(running).alias("sum_n"),
        )
    )
    days_over_total = F.col("cnt") * (F.unix_date("day") - F.lit(loan_days)) - F.col("sum_n")
    return series.select(
        "day",
        F.col("cnt").cast("bigint").alias("overdue_loans"),
        (days_over_total.cast("decimal(28,0)") * F.lit(daily_fine).cast("decimal(4,2)"))
        .cast("decimal(38,2)").alias("fines"),
    )


DAILY_OUTSTANDING_FINES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-06-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)),
l AS (SELECT DISTINCT * FROM issued_status),
r AS (SELECT issued_id, MIN(return_date) AS first_ret FROM return_status GROUP BY issued_id),
x AS (
  SELECT d.day, l.issued_date
  FROM days d JOIN l ON (d.day - l.issued_date) > 30
  LEFT JOIN r ON r.issued_id = l.issued_id
  WHERE r.first_ret IS NULL OR r.first_ret > d.day
)
SELECT d.day, COUNT(x.issued_date) AS overdue_loans,
       CAST(COALESCE(SUM(CAST((x.day - x.issued_date) - 30 AS DECIMAL(18,0)) * 0.50), 0) AS DECIMAL(38,2)) AS fines
FROM days d LEFT JOIN x ON x.day = d.day
GROUP BY d.day
"""


def _aging_bucket() -> Column:
    return (
        F.when(F.col("days_overdue") <= 30, F.lit("1-30"))
        .when(F.col("days_overdue") <= 90, F.lit("31-90"))
        .when(F.col("days_overdue") <= 365, F.lit("91-365"))
        .otherwise(F.lit("over_365"))
    )


def overdue_aging_buckets(
    lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Open overdue loans per branch and overdue-age bucket, with fines.

    Counted per (employee, bucket) first, so the kiosk's loans fold in the
    partial aggregate before meeting the employee table.
    """
    returned = lib.returns.select("issued_id").where(F.col("issued_id").isNotNull())
    overdue = (
        lib.loans_where(F.col("issued_date") < F.lit(overdue_cutoff(as_of, loan_days)))
        .join(returned, "issued_id", "left_anti")
        .withColumn("days_overdue", age_days("issued_date", as_of) - F.lit(loan_days))
    )
    per_emp = overdue.groupBy("issued_emp_id", _aging_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("days_overdue").alias("days")
    )
    branches = loan_branches(lib).withColumnRenamed("emp_id", "issued_emp_id")
    return (
        per_emp.join(branches, "issued_emp_id", "left")
        .groupBy("branch_id", "bucket")
        .agg(F.sum("loans").cast("bigint").alias("loans"), F.sum("days").alias("days"))
        .select(
            "branch_id", "bucket", "loans",
            (F.col("days").cast("decimal(20,0)") * F.lit(daily_fine).cast("decimal(4,2)")).cast("decimal(38,2)").alias("fines"),
        )
    )


OVERDUE_AGING_BUCKETS_SQL = """
WITH o AS (
  SELECT l.issued_emp_id, CAST((DATE '2024-07-01' - l.issued_date) - 30 AS BIGINT) AS d
  FROM (SELECT DISTINCT * FROM issued_status) l
  WHERE l.issued_id NOT IN (SELECT issued_id FROM return_status WHERE issued_id IS NOT NULL)
    AND (DATE '2024-07-01' - l.issued_date) - 30 > 0
)
SELECT e.branch_id,
       CASE WHEN d <= 30 THEN '1-30' WHEN d <= 90 THEN '31-90' WHEN d <= 365 THEN '91-365' ELSE 'over_365' END AS bucket,
       COUNT(*) AS loans, CAST(SUM(d * 0.50) AS DECIMAL(38,2)) AS fines
FROM o LEFT JOIN employees e ON e.emp_id = o.issued_emp_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Members
# ---------------------------------------------------------------------------


def members_never_borrowed(lib: Library) -> DataFrame:
    """Members that no loan names."""
    borrowers = lib.issued_status.select(F.col("issued_member_id").alias("member_id")).where(
        F.col("member_id").isNotNull()
    )
    return lib.members.join(borrowers, "member_id", "left_anti")


MEMBERS_NEVER_BORROWED_SQL = """
SELECT * FROM members m
WHERE NOT EXISTS (SELECT 1 FROM issued_status i WHERE i.issued_member_id = m.member_id)
"""


def member_cohort_activity(lib: Library) -> DataFrame:
    """Per registration-month cohort and later issue month: cohort size and
    the number of its members who borrowed that month."""
    members = lib.members.where(F.col("reg_date").isNotNull()).select(
        "member_id", month_start("reg_date").alias("cohort")
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    borrowing = lib.issued_status.select(
        F.col("issued_member_id").alias("member_id"), month_start("issued_date").alias("month")
    ).where(F.col("member_id").isNotNull()).distinct()
    active = (
        borrowing.join(members, "member_id")
        .where(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort").select("cohort", "month", "cohort_size", "active")


MEMBER_COHORT_ACTIVITY_SQL = """
WITH m AS (SELECT member_id, date_trunc('month', reg_date) AS cohort FROM members WHERE reg_date IS NOT NULL),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM m GROUP BY cohort)
SELECT CAST(m.cohort AS DATE) AS cohort, CAST(date_trunc('month', i.issued_date) AS DATE) AS month,
       s.cohort_size, COUNT(DISTINCT m.member_id) AS active
FROM issued_status i JOIN m ON m.member_id = i.issued_member_id JOIN s ON s.cohort = m.cohort
WHERE date_trunc('month', i.issued_date) >= m.cohort
GROUP BY 1, 2, 3
"""


def member_activity_summary(
    lib: Library, as_of: dt.date | str = REPORT_AS_OF, loan_days: int = LOAN_DAYS,
    daily_fine: Decimal = DAILY_FINE,
) -> DataFrame:
    """Per member: loans, returned, open, overdue, fines owed, last loan date."""
    returned = (
        lib.returns.select("issued_id").where(F.col("issued_id").isNotNull()).distinct()
        .withColumn("_ret", F.lit(True))
    )
    days_over = age_days("issued_date", as_of) - F.lit(loan_days)
    is_overdue = F.col("_ret").isNull() & (days_over > 0)
    per_member = (
        lib.loans_where(F.col("issued_member_id").isNotNull())
        .select("issued_id", "issued_member_id", "issued_date")
        .join(returned, "issued_id", "left")
        .groupBy(F.col("issued_member_id").alias("member_id"))
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count("_ret").alias("returned"),
            F.count(F.when(is_overdue, F.lit(1))).alias("overdue"),
            F.sum(F.when(is_overdue, days_over)).alias("days"),
            F.max("issued_date").alias("last_issued"),
        )
    )
    return lib.members.select("member_id").join(per_member, "member_id", "left").select(
        "member_id",
        F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
        (F.coalesce("loans", F.lit(0)) - F.coalesce("returned", F.lit(0))).cast("bigint").alias("open"),
        F.coalesce("overdue", F.lit(0)).cast("bigint").alias("overdue"),
        F.coalesce(fine_amount(F.col("days"), daily_fine), F.lit(Decimal("0.00")))
        .cast("decimal(38,2)").alias("fines"),
        "last_issued",
    )


MEMBER_ACTIVITY_SUMMARY_SQL = """
WITH l AS (
  SELECT d.*, (r.issued_id IS NOT NULL) AS ret, (DATE '2024-07-01' - d.issued_date) - 30 AS over
  FROM (SELECT DISTINCT * FROM issued_status) d
  LEFT JOIN (SELECT DISTINCT issued_id FROM return_status) r ON r.issued_id = d.issued_id
)
SELECT m.member_id,
       COUNT(l.issued_id) AS loans,
       COUNT(l.issued_id) FILTER (WHERE l.ret) AS returned,
       COUNT(l.issued_id) FILTER (WHERE NOT l.ret) AS open,
       COUNT(l.issued_id) FILTER (WHERE NOT l.ret AND l.over > 0) AS overdue,
       CAST(COALESCE(SUM(CASE WHEN NOT l.ret AND l.over > 0 THEN l.over * 0.50 END), 0) AS DECIMAL(38,2)) AS fines,
       MAX(l.issued_date) AS last_issued
FROM members m LEFT JOIN l ON l.issued_member_id = m.member_id
GROUP BY m.member_id
"""


def possible_duplicate_members(lib: Library) -> DataFrame:
    """Members registered more than once: same normalised name and address
    under different ids.

    Each duplicate id is paired with the smallest id of its group (one row
    per duplicate, so a large group of namesakes grows the output linearly,
    not quadratically); for the usual two-registration case this is the one
    pair of the group.
    """
    keyed = lib.members.where(
        F.col("member_name").isNotNull() & F.col("member_address").isNotNull()
    ).select(
        "member_id",
        normal_text("member_name").alias("_name"),
        normal_text("member_address").alias("_addr"),
    ).distinct()
    first = keyed.groupBy("_name", "_addr").agg(
        F.min("member_id").alias("first_id"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    return (
        keyed.join(first, ["_name", "_addr"])
        .where(F.col("member_id") != F.col("first_id"))
        .select(F.col("first_id").alias("member_id"), F.col("member_id").alias("other_member_id"))
    )


#: Every pair of ids sharing the normalised name and address, as the pairs
#: are defined; equal to the query's rows while no group has three or more ids.
POSSIBLE_DUPLICATE_MEMBERS_SQL = r"""
WITH k AS (
  SELECT DISTINCT member_id,
         lower(trim(regexp_replace(member_name, '\s+', ' ', 'g'))) AS n,
         lower(trim(regexp_replace(member_address, '\s+', ' ', 'g'))) AS a
  FROM members WHERE member_name IS NOT NULL AND member_address IS NOT NULL
)
SELECT x.member_id, y.member_id AS other_member_id
FROM k x JOIN k y ON x.n = y.n AND x.a = y.a AND x.member_id < y.member_id
"""


# ---------------------------------------------------------------------------
# Staff and branches
# ---------------------------------------------------------------------------


def employee_monthly_workload(lib: Library) -> DataFrame:
    """Loans per employee (the kiosk included, null its own group) and month,
    with the employee's share of the month's loans."""
    per_emp = lib.loans.groupBy("issued_emp_id", month_start("issued_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    totals = per_emp.groupBy("month").agg(F.sum("loans").alias("_total"))
    return per_emp.join(totals, "month").select(
        "issued_emp_id", "month", "loans", (F.col("loans") / F.col("_total")).alias("share")
    )


EMPLOYEE_MONTHLY_WORKLOAD_SQL = """
WITH p AS (
  SELECT issued_emp_id, CAST(date_trunc('month', issued_date) AS DATE) AS month, COUNT(*) AS loans
  FROM (SELECT DISTINCT * FROM issued_status) GROUP BY 1, 2
)
SELECT issued_emp_id, month, loans, CAST(loans AS DOUBLE) / SUM(loans) OVER (PARTITION BY month) AS share FROM p
"""


def branch_staff_summary(lib: Library) -> DataFrame:
    """Per branch: staff count, salary total, manager's name, loans by its staff."""
    loans_per_emp = lib.loans.groupBy("issued_emp_id").agg(F.count(F.lit(1)).alias("_loans"))
    staff = (
        lib.employees.select("emp_id", "salary", "branch_id")
        .join(loans_per_emp, F.col("emp_id") == F.col("issued_emp_id"), "left")
        .groupBy("branch_id")
        .agg(
            F.count(F.lit(1)).alias("staff"),
            money_total(F.col("salary")).alias("salary_total"),
            F.sum("_loans").alias("loans"),
        )
    )
    names = lib.employees.select(F.col("emp_id").alias("manager_id"), F.col("emp_name").alias("manager_name"))
    return (
        lib.branch.select("branch_id", "manager_id")
        .join(staff, "branch_id", "left")
        .join(names, "manager_id", "left")
        .select(
            "branch_id", "manager_name",
            F.coalesce("staff", F.lit(0)).cast("bigint").alias("staff"),
            "salary_total",
            F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
        )
    )


BRANCH_STAFF_SUMMARY_SQL = """
SELECT b.branch_id, m.emp_name AS manager_name,
       (SELECT COUNT(*) FROM employees e WHERE e.branch_id = b.branch_id) AS staff,
       (SELECT CAST(SUM(salary) AS DECIMAL(38,2)) FROM employees e WHERE e.branch_id = b.branch_id) AS salary_total,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM issued_status) l
          JOIN employees e ON e.emp_id = l.issued_emp_id WHERE e.branch_id = b.branch_id) AS loans
FROM branch b LEFT JOIN employees m ON m.emp_id = b.manager_id
"""


def monthly_circulation(lib: Library) -> DataFrame:
    """Loans issued (by issue month) and returns made (by return month, dated
    returns of existing loans only) per branch."""
    branches = loan_branches(lib).withColumnRenamed("emp_id", "issued_emp_id")
    loans = lib.loans.select("issued_id", "issued_emp_id", "issued_date")
    issued = loans.groupBy("issued_emp_id", month_start("issued_date").alias("month")).agg(
        F.count(F.lit(1)).alias("issued"), F.lit(0).cast("bigint").alias("returned")
    )
    returned = (
        lib.returns.where(F.col("return_date").isNotNull() & F.col("issued_id").isNotNull())
        .select("issued_id", "return_date")
        .join(loans.select("issued_id", "issued_emp_id"), "issued_id")
        .groupBy("issued_emp_id", month_start("return_date").alias("month"))
        .agg(F.lit(0).cast("bigint").alias("issued"), F.count(F.lit(1)).alias("returned"))
    )
    return (
        issued.unionByName(returned)
        .join(branches, "issued_emp_id", "left")
        .groupBy("branch_id", "month")
        .agg(F.sum("issued").cast("bigint").alias("issued"), F.sum("returned").cast("bigint").alias("returned"))
    )


MONTHLY_CIRCULATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM issued_status),
lb AS (SELECT l.issued_id, l.issued_date, e.branch_id FROM l LEFT JOIN employees e ON e.emp_id = l.issued_emp_id),
ev AS (
  SELECT branch_id, CAST(date_trunc('month', issued_date) AS DATE) AS month, 1 AS i, 0 AS r FROM lb
  UNION ALL
  SELECT lb.branch_id, CAST(date_trunc('month', rs.return_date) AS DATE), 0, 1
  FROM return_status rs JOIN lb ON lb.issued_id = rs.issued_id WHERE rs.return_date IS NOT NULL
)
SELECT branch_id, month, CAST(SUM(i) AS BIGINT) AS issued, CAST(SUM(r) AS BIGINT) AS returned
FROM ev GROUP BY branch_id, month
"""


def loan_ledger(lib: Library) -> DataFrame:
    """One wide row per distinct loan with member, book, branch and first return."""
    members = single_row_lookup(lib.members, "member_id", ["member_name"]).withColumnRenamed(
        "member_id", "issued_member_id"
    )
    books = single_row_lookup(lib.books, "isbn", ["book_title", "category", "rental_price"]).withColumnRenamed(
        "isbn", "issued_book_isbn"
    )
    branches = loan_branches(lib).withColumnRenamed("emp_id", "issued_emp_id")
    return (
        lib.loans.join(first_returns(lib), "issued_id", "left")
        .join(members, "issued_member_id", "left")
        .join(books, "issued_book_isbn", "left")
        .join(branches, "issued_emp_id", "left")
        .select(
            "issued_id", "issued_date", "issued_member_id", "member_name", "issued_book_isbn",
            "book_title", "category", "rental_price", "issued_emp_id", "branch_id",
            F.coalesce("return_count", F.lit(0)).cast("bigint").alias("return_count"),
            "first_return_date",
            F.datediff("first_return_date", "issued_date").alias("days_kept"),
        )
    )


LOAN_LEDGER_SQL = """
WITH b AS (
  SELECT isbn, CASE WHEN COUNT(*) = 1 THEN MIN(book_title) END AS book_title,
         CASE WHEN COUNT(*) = 1 THEN MIN(category) END AS category,
         CASE WHEN COUNT(*) = 1 THEN MIN(rental_price) END AS rental_price
  FROM (SELECT DISTINCT * FROM books) GROUP BY isbn
),
r AS (SELECT issued_id, COUNT(*) AS n, MIN(return_date) AS first_ret FROM return_status GROUP BY issued_id)
SELECT l.issued_id, l.issued_date, l.issued_member_id, m.member_name, l.issued_book_isbn,
       b.book_title, b.category, b.rental_price, l.issued_emp_id, e.branch_id,
       COALESCE(r.n, 0) AS return_count, r.first_ret AS first_return_date,
       CAST(r.first_ret - l.issued_date AS INT) AS days_kept
FROM (SELECT DISTINCT * FROM issued_status) l
LEFT JOIN members m ON m.member_id = l.issued_member_id
LEFT JOIN b ON b.isbn = l.issued_book_isbn
LEFT JOIN employees e ON e.emp_id = l.issued_emp_id
LEFT JOIN r ON r.issued_id = l.issued_id
"""


# ---------------------------------------------------------------------------
# Co-borrowing
# ---------------------------------------------------------------------------


def co_borrowed_books(lib: Library, min_members: int = 5) -> DataFrame:
    """Pairs of ISBNs borrowed by at least ``min_members`` common members.

    Only books with at least ``min_members`` borrowers can form such a pair,
    so each member's distinct books are pruned to those before any pair is
    formed.  Books are numbered, and the pairs of all members counted as numbers.
    """
    borrowed = lib.issued_status.where(
        F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull()
    ).select(F.col("issued_member_id").alias("m"), F.col("issued_book_isbn").alias("isbn")).distinct()
    popular = borrowed.groupBy("isbn").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_members)
    books = number_keys(popular, "isbn")
    lists = borrowed.join(books, "isbn").groupBy("m").agg(F.sort_array(F.collect_list("number")).alias("items"))
    pairs = frequent_pairs(lists.select("items"), min_members)
    first = books.select(F.col("number").alias("first"), F.col("isbn").alias("_a"))
    second = books.select(F.col("number").alias("second"), F.col("isbn").alias("_b"))
    return pairs.join(first, "first").join(second, "second").select(
        F.least("_a", "_b").alias("isbn_a"), F.greatest("_a", "_b").alias("isbn_b"), F.col("n").alias("members"))


CO_BORROWED_BOOKS_SQL = """
WITH mb AS (
  SELECT DISTINCT issued_member_id AS m, issued_book_isbn AS isbn FROM issued_status
  WHERE issued_member_id IS NOT NULL AND issued_book_isbn IS NOT NULL
)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, COUNT(*) AS members
FROM mb a JOIN mb b ON a.m = b.m AND a.isbn < b.isbn
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""


# ---------------------------------------------------------------------------
# Collection planning
# ---------------------------------------------------------------------------


def category_monthly_loans(lib: Library) -> DataFrame:
    """Loans per book category and issue month, with the change from the
    category's previous month that had loans (null for its first month).

    The category comes from the book's single catalogue row (null when the
    ISBN is null, unknown or on differing rows).  The month-over-month step
    is a ``lag`` over the per-category monthly counts - at most one row per
    category and month - never over loan rows.
    """
    categories = single_row_lookup(lib.books, "isbn", ["category"]).withColumnRenamed(
        "isbn", "issued_book_isbn"
    )
    monthly = (
        lib.loans.select("issued_book_isbn", month_start("issued_date").alias("month"))
        .join(categories, "issued_book_isbn", "left")
        .groupBy("category", "month")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    previous = F.lag("loans").over(Window.partitionBy("category").orderBy("month"))
    return monthly.select("category", "month", "loans", (F.col("loans") - previous).alias("change"))


CATEGORY_MONTHLY_LOANS_SQL = """
WITH cat AS (
  SELECT isbn, CASE WHEN COUNT(*) = 1 THEN MIN(category) END AS category
  FROM (SELECT DISTINCT * FROM books) GROUP BY isbn
),
m AS (
  SELECT c.category, CAST(date_trunc('month', l.issued_date) AS DATE) AS month, COUNT(*) AS loans
  FROM (SELECT DISTINCT * FROM issued_status) l LEFT JOIN cat c ON c.isbn = l.issued_book_isbn
  GROUP BY 1, 2
)
SELECT category, month, loans, loans - LAG(loans) OVER (PARTITION BY category ORDER BY month) AS change FROM m
"""
