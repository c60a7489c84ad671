"""Set-based inserts, updates and deletes.

Parquet tables cannot be updated in place, so every mutation returns the
table's *next state* (and, where rows can be refused, a report of what
happened to each candidate row); the job persists the next state as a new
table version.  A predicate that is null leaves a row alone, as SQL's
``WHERE`` does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.sources.tables import BOOKS, ISSUED_STATUS, MEMBERS, RETURN_STATUS, Library


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` is true; false or null leaves the row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def backfill_column(df: DataFrame, column: str, value, dtype: str = "string") -> DataFrame:
    """Unconditional update: ``column`` holds ``value`` in every row (added if missing)."""
    return df.withColumn(column, F.lit(value).cast(dtype))


def add_column(df: DataFrame, column: str, dtype: str = "string") -> DataFrame:
    """Add ``column``, null in every existing row."""
    return df.withColumn(column, F.lit(None).cast(dtype))


def insert_rows(
    table: DataFrame, rows: DataFrame, key: str, *, max_len: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` to ``table`` by column name, keeping keys valid.

    A new row is rejected when its key is null, over ``max_len`` characters,
    already in ``table``, or repeated within ``rows`` (every copy of a repeated
    new key is refused).  Columns missing from ``rows`` are null.  Returns
    ``(next_table, rejected_rows)``.
    """
    existing = table.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_exists", F.lit(True))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    checked = rows.join(existing, key, "left").join(counts, key, "left")
    bad = (
        F.col(key).isNull() | (F.char_length(key) > max_len) | F.col("_exists").isNotNull() | (F.col("_n") > 1)
    )
    checked = checked.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    accepted = checked.where(~F.col("_bad")).drop("_exists", "_n", "_bad")
    rejected = checked.where(F.col("_bad")).drop("_exists", "_n", "_bad")
    return table.unionByName(accepted, allowMissingColumns=True).select(*table.columns), rejected


def update_member_address(
    lib: Library, member_id: str = "C000000103", new_address: str = "125 Oak St"
) -> DataFrame:
    """Next members table: one member's address replaced, every other row kept."""
    return update_where(
        lib.members, F.col("member_id") == F.lit(member_id), {"member_address": F.lit(new_address)}
    ).select(*MEMBERS.fieldNames())


UPDATE_MEMBER_ADDRESS_SQL = """
SELECT member_id, member_name,
       CASE WHEN member_id = 'C000000103' THEN '125 Oak St' ELSE member_address END AS member_address,
       reg_date
FROM members
"""


def backfill_book_quality(lib: Library, value: str = "Good") -> DataFrame:
    """Next returns table: every return's quality set to ``value``."""
    return backfill_column(lib.return_status, "book_quality", value).select(*RETURN_STATUS.fieldNames())


BACKFILL_BOOK_QUALITY_SQL = """
SELECT return_id, issued_id, return_book_name, return_date, return_book_isbn, 'Good' AS book_quality
FROM return_status
"""


def delete_where(
    lib: Library, cond: Column, *, blocked_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Delete loans matching ``cond`` unless a return still names them.

    Returns ``(outcomes, next_loans)``: one outcome row per matching stored
    loan row (``deleted`` or ``blocked``), and the loan table without the
    deleted rows.  One left join against the distinct referenced loan ids
    decides every row.
    """
    refs = (blocked_by if blocked_by is not None else lib.return_status).select(
        F.col("issued_id").alias("_ref")
    ).where(F.col("_ref").isNotNull()).distinct().withColumn("_blocked", F.lit(True))
    hit = F.coalesce(cond, F.lit(False))
    marked = (
        lib.issued_status.withColumn("_hit", hit)
        .join(refs, F.col("issued_id") == F.col("_ref"), "left")
        .withColumn(
            "outcome",
            F.when(~F.col("_hit"), F.lit(None))
            .when(F.col("_blocked").isNotNull(), F.lit("blocked"))
            .otherwise(F.lit("deleted")),
        )
    )
    outcomes = marked.where(F.col("_hit")).select("issued_id", "issued_date", "outcome")
    next_loans = marked.where(F.coalesce(F.col("outcome"), F.lit("kept")) != F.lit("deleted")).select(
        *ISSUED_STATUS.fieldNames()
    )
    return outcomes, next_loans


def delete_loans_before(lib: Library, before: dt.date = dt.date(2019, 7, 1)) -> tuple[DataFrame, DataFrame]:
    """Delete loans issued before ``before`` (the blocked ones stay)."""
    return delete_where(lib, F.col("issued_date") < F.lit(before))


DELETE_LOANS_SQL = """
SELECT i.issued_id, i.issued_date,
       CASE WHEN i.issued_id IN (SELECT issued_id FROM return_status WHERE issued_id IS NOT NULL)
            THEN 'blocked' ELSE 'deleted' END AS outcome
FROM issued_status i
WHERE i.issued_date < DATE '2019-07-01'
"""


def sync_status_from_returns(lib: Library) -> DataFrame:
    """Books flagged exactly ``no`` go back to ``yes`` when the ISBN has loans,
    all of them returned; every other row and column is unchanged.

    Per ISBN, the number of loans and of returned loans is one grouped count
    (a partial aggregate, so busy books fold early); the small per-ISBN result
    then meets the distinct book rows.
    """
    returned = (
        lib.returns.select("issued_id").where(F.col("issued_id").isNotNull()).distinct()
        .withColumn("_returned", F.lit(1))
    )
    per_isbn = (
        lib.loans_where(F.col("issued_book_isbn").isNotNull())
        .select("issued_id", "issued_book_isbn")
        .join(returned, "issued_id", "left")
        .groupBy(F.col("issued_book_isbn").alias("isbn"))
        .agg(F.count(F.lit(1)).alias("_loans"), F.count("_returned").alias("_returned"))
        .where((F.col("_loans") > 0) & (F.col("_loans") == F.col("_returned")))
        .select("isbn", F.lit(True).alias("_all_returned"))
    )
    books = lib.catalog.join(per_isbn, "isbn", "left")
    return update_where(
        books, (F.col("status") == F.lit("no")) & F.col("_all_returned"), {"status": F.lit("yes")}
    ).select(*BOOKS.fieldNames())


SYNC_STATUS_FROM_RETURNS_SQL = """
WITH l AS (SELECT DISTINCT * FROM issued_status WHERE issued_book_isbn IS NOT NULL),
     r AS (SELECT DISTINCT issued_id FROM return_status WHERE issued_id IS NOT NULL),
     s AS (SELECT l.issued_book_isbn AS isbn, COUNT(*) AS n, COUNT(r.issued_id) AS n_ret
           FROM l LEFT JOIN r ON r.issued_id = l.issued_id GROUP BY l.issued_book_isbn)
SELECT b.isbn, b.book_title, b.category, b.rental_price,
       CASE WHEN b.status = 'no' AND s.n > 0 AND s.n = s.n_ret THEN 'yes' ELSE b.status END AS status,
       b.author, b.publisher
FROM (SELECT DISTINCT * FROM books) b LEFT JOIN s ON s.isbn = b.isbn
"""
