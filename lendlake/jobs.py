"""Runnable jobs, one per named query.

Each job takes ``(spark, tables_dir)``: the session and the folder holding the
library tables as ``<name>.parquet``.  It reads the tables, runs the
operators, writes what the job must persist (below the session's shared
``spark.checkpoint.dir`` folder, in a fresh folder per run) and returns the
result DataFrame without collecting it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import (
    analytics, audits, dashboards, fines, forecast, imports, integrity, members, mutations, reports, requests, risk,
)
from lendlake.plans import circulation
from lendlake.streaming import desk_feed
from lendlake.session import new_output_dir
from lendlake.sources import csv_export, csv_files, csv_lines, tables
from lendlake.sources.sinks import replace_table, save_table, save_tables, table_changes
from lendlake.sources.tables import CSV_LAYOUTS, DESK_REQUESTS, LIBRARY_SCHEMAS, Library, load_library, read_table


def _out(spark: SparkSession, label: str) -> str:
    return new_output_dir(spark, label)


# --- derived tables (saved snapshots) --------------------------------------
#
# With ``out``, a job saves below that folder and fails if its table is there;
# a stream resumes there.  Without it, each run has a new folder.


def overdue_fines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fines owed per member as of 2024-07-01, saved as ``overdue_books_summary``."""
    lib = load_library(spark, tables_dir)
    return save_table(fines.overdue_fines(lib), out or _out(spark, "overdue_fines"), "overdue_books_summary")


def book_issue_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Loans per book, saved as ``book_issued_cnt``."""
    lib = load_library(spark, tables_dir)
    return save_table(reports.book_issue_counts(lib), out or _out(spark, "book_issue_counts"), "book_issued_cnt")


def expensive_books(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Books priced above 7.00, saved as ``expensive_books``."""
    lib = load_library(spark, tables_dir)
    return save_table(reports.expensive_books(lib), out or _out(spark, "expensive_books"), "expensive_books")


def branch_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Branch performance from the staff side, saved as ``branch_reports``."""
    lib = load_library(spark, tables_dir)
    return save_table(reports.branch_report(lib), out or _out(spark, "branch_report"), "branch_reports")


def active_members(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Members with a loan in the last two months, saved as ``active_members``."""
    lib = load_library(spark, tables_dir)
    return save_table(reports.active_members(lib), out or _out(spark, "active_members"), "active_members")


def saved_reports(lib: Library, as_of: str) -> dict[str, DataFrame]:
    """The five reports that are kept as tables, by table name."""
    return {
        "book_issued_cnt": reports.book_issue_counts(lib),
        "expensive_books": reports.expensive_books(lib),
        "branch_reports": reports.branch_report(lib),
        "active_members": reports.active_members(lib, as_of),
        "overdue_books_summary": fines.overdue_fines(lib, as_of),
    }


def refresh_saved_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Save the five reports as of 2024-07-01, apply the desk log, and replace them by their state a month later.

    Returns every row that changed, with the report's name.
    """
    out = out or _out(spark, "refresh_saved_reports")
    lib = load_library(spark, tables_dir)
    _, _, after = _apply_and_save(spark, tables_dir, "refresh_saved_reports_state", circulation.apply_desk_requests)
    old = {name: replace_table(df, out, name) for name, df in saved_reports(lib, "2024-07-01").items()}
    new = {name: replace_table(df, out, name) for name, df in saved_reports(lib.replace(**after), "2024-08-01").items()}
    changes = [
        table_changes(old[name], new[name]).select(F.lit(name).alias("table_name"), F.col(old[name].columns[0]).cast("string").alias("key_value"), "change")
        for name in old]
    return reduce(DataFrame.unionByName, changes)


# --- reports ----------------------------------------------------------------


def loans_by_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles issued by the self-service kiosk, one row per stored loan."""
    return reports.loans_by_employee(load_library(spark, tables_dir))


def repeat_issuing_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with more than one loan."""
    return reports.repeat_issuing_employees(load_library(spark, tables_dir))


def books_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books of the ``Classic`` category."""
    return reports.books_in_category(load_library(spark, tables_dir))


def rental_income_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rental income and loan count per category."""
    return reports.rental_income_by_category(load_library(spark, tables_dir))


def recent_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members registered in the 180 days before 2024-07-01, or later."""
    return reports.recent_members(load_library(spark, tables_dir))


def employees_with_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees with their branch and its manager's name."""
    return reports.employees_with_manager(load_library(spark, tables_dir))


def unreturned_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans with no return row."""
    return reports.unreturned_loans(load_library(spark, tables_dir))


def late_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns made after the 30-day loan period."""
    return reports.late_returns(load_library(spark, tables_dir))


def overdue_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans over 30 days old with no dated return."""
    return reports.overdue_loans(load_library(spark, tables_dir))


def returned_book_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each return with its book's stored status."""
    return reports.returned_book_status(load_library(spark, tables_dir))


def books_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books flagged as out."""
    return reports.books_by_status(load_library(spark, tables_dir))


def lookup_loans_by_isbn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of the books named in the desk requests."""
    lib = load_library(spark, tables_dir)
    return reports.lookup_loans_by_isbn(
        lib, read_table(spark, tables_dir, "desk_requests"), isbn_col="issued_book_isbn"
    )


def branch_report_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch performance from the loan side."""
    return reports.branch_report_active(load_library(spark, tables_dir))


def top_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three employees with most loans."""
    return reports.top_employees(load_library(spark, tables_dir))


def high_risk_members_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans of damaged books by members with more than two of them, with counts."""
    return reports.high_risk_members_window(load_library(spark, tables_dir))


def high_risk_members_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-risk loans without the count."""
    return reports.high_risk_members_subquery(load_library(spark, tables_dir))


def loans_with_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loan with its book's catalogue columns."""
    return reports.loans_with_books(load_library(spark, tables_dir))


def repeat_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with more than one loan."""
    return reports.repeat_borrowers(load_library(spark, tables_dir))


def damaged_return_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with more than two returns marked ``Damaged``."""
    return reports.damaged_return_members(load_library(spark, tables_dir))


def member_fine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines per member plus each fined member's loan count."""
    return fines.member_fine_summary(load_library(spark, tables_dir))


def top_members_by_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five members owing most."""
    return fines.top_members_by_fines(load_library(spark, tables_dir))


def overdue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans split into overdue and on time."""
    return fines.overdue_share(load_library(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category, per loan and as a share."""
    return dashboards.category_revenue_share(load_library(spark, tables_dir))


def branch_issue_return_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued and returned per branch, long form."""
    return dashboards.branch_issue_return_series(load_library(spark, tables_dir))


# --- integrity ---------------------------------------------------------------


def conform_key_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the eleven key columns that break the 50-character or NOT NULL rule."""
    return integrity.conform_key_columns(load_library(spark, tables_dir))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated primary keys."""
    return integrity.check_primary_keys(load_library(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child values without a parent, per foreign key."""
    return integrity.check_foreign_keys(load_library(spark, tables_dir))


def find_orphan_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns naming no loan."""
    return integrity.find_orphan_returns(load_library(spark, tables_dir))


def delete_orphan_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns without the orphans, written as the next ``return_status``."""
    lib = load_library(spark, tables_dir)
    return save_table(integrity.delete_orphan_returns(lib), _out(spark, "delete_orphan_returns"), "return_status")


def dedupe_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of books and loans with copy counts; writes both cleaned tables."""
    lib = load_library(spark, tables_dir)
    report, cleaned = integrity.dedupe_repeated_rows(lib)
    save_tables(cleaned, _out(spark, "dedupe_repeated_rows"))
    return report


def library_load_and_constrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, repeat and reference findings; writes the six cleaned tables and the rows kept back."""
    lib = load_library(spark, tables_dir)
    findings, cleaned, quarantined = integrity.constrain_library(lib)
    out = _out(spark, "library_load_and_constrain")
    save_tables(cleaned.as_dict(), f"{out}/clean")
    save_tables(quarantined, f"{out}/quarantine")
    return save_table(findings, out, "findings")


# --- mutations ----------------------------------------------------------------


def update_member_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with one address changed, written as the next ``members``."""
    lib = load_library(spark, tables_dir)
    return save_table(mutations.update_member_address(lib), _out(spark, "update_member_address"), "members")


def backfill_book_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns with quality ``Good`` everywhere, written as the next ``return_status``."""
    lib = load_library(spark, tables_dir)
    return save_table(mutations.backfill_book_quality(lib), _out(spark, "backfill_book_quality"), "return_status")


def delete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete loans issued before 2019-07-01 unless returned; writes the next loans."""
    lib = load_library(spark, tables_dir)
    outcomes, next_loans = mutations.delete_loans_before(lib)
    out = _out(spark, "delete_loans")
    save_table(next_loans, out, "issued_status")
    return outcomes


def sync_status_from_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books flagged out but fully returned set back to ``yes``; writes the next books."""
    lib = load_library(spark, tables_dir)
    return save_table(mutations.sync_status_from_returns(lib), _out(spark, "sync_status_from_returns"), "books")


def merge_duplicate_members(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merge members registered more than once; writes the next members and loans, returns each retired id."""
    lib, out = load_library(spark, tables_dir), out or _out(spark, "merge_duplicate_members")
    retired = save_table(members.retired_members(lib), out, "retired")
    report, next_members, next_loans = members.merge_members(lib, retired)
    save_tables({"members": next_members, "issued_status": next_loans}, out)
    return report


# --- analytics and audits -------------------------------------------------------


def loan_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of days kept per category."""
    return analytics.loan_duration_percentiles(load_library(spark, tables_dir))


def approx_loan_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of days kept per branch."""
    return analytics.approx_loan_duration_quantiles(load_library(spark, tables_dir))


def approx_distinct_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and estimated distinct borrowers per branch and month."""
    return analytics.approx_distinct_borrowers(load_library(spark, tables_dir))


def popular_books_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-lent books of each category."""
    return analytics.popular_books_per_category(load_library(spark, tables_dir))


def book_turnaround_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between a return and the next loan of the same book."""
    return analytics.book_turnaround_times(load_library(spark, tables_dir))


def daily_outstanding_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overdue loans and fines outstanding on each day of June 2024."""
    return analytics.daily_outstanding_fines(load_library(spark, tables_dir))


def overdue_aging_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open overdue loans per branch by overdue age."""
    return analytics.overdue_aging_buckets(load_library(spark, tables_dir))


def members_never_borrowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members without any loan."""
    return analytics.members_never_borrowed(load_library(spark, tables_dir))


def member_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrowing members per registration cohort and month."""
    return analytics.member_cohort_activity(load_library(spark, tables_dir))


def member_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member loans, returns, open and overdue loans, fines, last loan."""
    return analytics.member_activity_summary(load_library(spark, tables_dir))


def possible_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members registered twice under different ids."""
    return analytics.possible_duplicate_members(load_library(spark, tables_dir))


def employee_monthly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per employee and month with the month share."""
    return analytics.employee_monthly_workload(load_library(spark, tables_dir))


def branch_staff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff, salaries, manager and loans per branch."""
    return analytics.branch_staff_summary(load_library(spark, tables_dir))


def monthly_circulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans issued and returns made per branch and month."""
    return analytics.monthly_circulation(load_library(spark, tables_dir))


def co_borrowed_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of books borrowed by at least five of the same members."""
    return analytics.co_borrowed_books(load_library(spark, tables_dir))


def title_mismatch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose copied title differs from the catalogue title."""
    return audits.title_mismatch_audit(load_library(spark, tables_dir))


def return_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns with impossible or missing dates, or repeated."""
    return audits.return_date_audit(load_library(spark, tables_dir))


def status_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books whose stored status disagrees with their open loans."""
    return audits.status_drift_audit(load_library(spark, tables_dir))


def loan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per loan, written as a table partitioned by issue month."""
    lib = load_library(spark, tables_dir)
    ledger = analytics.loan_ledger(lib).withColumn("issue_month", F.date_format("issued_date", "yyyy-MM"))
    saved = save_table(ledger, _out(spark, "loan_ledger"), "loan_ledger", partition_by=["issue_month"])
    return saved.drop("issue_month")


# --- desk-request log ------------------------------------------------------------


def dedupe_redelivered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each desk request once, at its first arrival."""
    return requests.dedupe_requests(read_table(spark, tables_dir, "desk_requests"))


def late_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desk requests that arrived over an hour after they were made."""
    return requests.late_request_audit(read_table(spark, tables_dir, "desk_requests"))


# --- issue and return processing ---------------------------------------------------


def _apply_and_save(spark: SparkSession, tables_dir: str, label: str, apply) -> tuple[str, DataFrame, dict]:
    lib = load_library(spark, tables_dir)
    applied = apply(lib, read_table(spark, tables_dir, "desk_requests"))
    out = _out(spark, label)
    outcomes = save_table(applied.outcomes, out, "outcomes")
    saved = save_tables(
        {"issued_status": applied.issued_status, "return_status": applied.return_status, "books": applied.books},
        out,
    )
    return out, outcomes, saved


def issue_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the desk log's issue requests; writes the next loans and books."""
    _, outcomes, _ = _apply_and_save(spark, tables_dir, "issue_books", circulation.issue_books)
    return outcomes.select("seq", "issued_id", "isbn", "outcome", "message")


def return_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the desk log's return requests; writes the next returns and books."""
    _, outcomes, _ = _apply_and_save(spark, tables_dir, "return_books", circulation.return_books)
    return outcomes.select("seq", "issued_id", "isbn", "outcome", "message")


def apply_desk_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole desk log in seq order; writes the next loans, returns and books."""
    _, outcomes, _ = _apply_and_save(spark, tables_dir, "apply_desk_requests", circulation.apply_desk_requests)
    return outcomes.select("seq", "op", "issued_id", "isbn", "outcome", "message")


def request_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desk requests per day, operation and outcome."""
    lib = load_library(spark, tables_dir)
    applied = circulation.apply_desk_requests(lib, read_table(spark, tables_dir, "desk_requests"))
    return circulation.outcome_daily_counts(applied.outcomes)


def overdue_fines_after_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the desk log, then the fines table as of 2024-08-01 on the new state."""
    out, _, saved = _apply_and_save(
        spark, tables_dir, "overdue_fines_after_requests", circulation.apply_desk_requests
    )
    lib = load_library(spark, tables_dir).replace(**saved)
    return save_table(fines.overdue_fines(lib, as_of="2024-08-01"), out, "overdue_books_summary")


# --- CSV uploads and exports -----------------------------------------------------


def _parsed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.parse_lines(read_table(spark, tables_dir, "import_lines"))


def ingest_import_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every uploaded line; writes one typed table per layout and a quarantine."""
    parsed = _parsed_uploads(spark, tables_dir)
    out = _out(spark, "ingest_import_lines")
    stored = save_table(parsed, out, "parsed_lines")
    save_tables({layout: csv_lines.typed_rows(stored, layout) for layout in CSV_LAYOUTS}, f"{out}/typed")
    save_table(csv_lines.quarantine(stored), out, "quarantine")
    return stored.select("source_file", "line_no", "layout", "outcome")


def add_book_quality_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded returns of the original layout with a null ``book_quality`` column."""
    return imports.add_book_quality_column(_parsed_uploads(spark, tables_dir))


def insert_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert uploaded book lines as new books; writes the next catalogue."""
    lib = load_library(spark, tables_dir)
    outcomes, next_books = imports.insert_books(lib, _parsed_uploads(spark, tables_dir))
    save_table(next_books, _out(spark, "insert_books"), "books")
    return outcomes


def merge_book_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the catalogue with uploaded book lines; writes the merged books."""
    lib = load_library(spark, tables_dir)
    merged = imports.merge_book_imports(lib, _parsed_uploads(spark, tables_dir))
    return save_table(merged, _out(spark, "merge_book_imports"), "books")


def merge_member_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert members with uploaded member lines; writes the merged members."""
    lib = load_library(spark, tables_dir)
    merged = imports.merge_member_imports(lib, _parsed_uploads(spark, tables_dir))
    return save_table(merged, _out(spark, "merge_member_imports"), "members")


def append_circulation_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append uploaded loans and returns; writes the next loans and returns."""
    lib = load_library(spark, tables_dir)
    outcomes, loans, returns = imports.append_circulation_imports(lib, _parsed_uploads(spark, tables_dir))
    save_tables({"issued_status": loans, "return_status": returns}, _out(spark, "append_circulation_imports"))
    return outcomes


def insert_library_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert uploaded rows of all layouts; writes the next tables and the refused rows with their reason."""
    parsed = save_table(_parsed_uploads(spark, tables_dir), out := _out(spark, "insert_library_uploads"), "parsed_lines")
    outcomes, after = imports.insert_uploads(load_library(spark, tables_dir), parsed)
    save_tables(after.as_dict(), f"{out}/tables")
    refused = outcomes.where("outcome <> 'inserted'")
    save_table(refused.join(parsed.select("source_file", "line_no", "line"), ["source_file", "line_no"]), out, "refused")
    return outcomes


def load_library_csv(spark: SparkSession, files_dir: str, out: str | None = None) -> DataFrame:
    """Load the CSV files of the six layouts, one folder or file for each table, and write them as typed tables.

    Returns what was loaded: every column's type, rows, nulls and distinct values.
    """
    out = out or _out(spark, "load_library_csv")
    loaded = {name: csv_files.load_stored_columns(spark, f"{files_dir}/{name}", name) for name in LIBRARY_SCHEMAS}
    return tables.profile_columns(spark, save_tables(loaded, out))


def export_library_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six library tables as CSV folders; returns records per table."""
    lib = load_library(spark, tables_dir)
    out = _out(spark, "export_library_csv")
    written = []
    for name, df in lib.as_dict().items():
        seen = Observation(name)
        csv_export.write_csv(df.observe(seen, F.count(F.lit(1)).alias("records")), LIBRARY_SCHEMAS[name], f"{out}/{name}")
        written.append((name, seen.get["records"]))
    return spark.createDataFrame(written, "table_name string, records long")


def scan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of every table after a schema check; saves them with checksums."""
    found = save_table(tables.scan_tables(spark, tables_dir), _out(spark, "scan_tables"), "checksums")
    return found.select("table_name", "rows", "columns")


# --- streams over the desk feed ---------------------------------------------------


def _desk_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return desk_feed.table_stream(spark, f"{tables_dir}/desk_requests.parquet", DESK_REQUESTS)


def desk_request_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of request time and operation, from the request stream."""
    root = _out(spark, "desk_request_hourly_counts")
    return desk_feed.hourly_request_counts(_desk_stream(spark, tables_dir), root)


def approx_top_requested_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty books most requested for issue, from a bounded stream summary."""
    root = _out(spark, "approx_top_requested_books")
    return desk_feed.top_requested_books(_desk_stream(spark, tables_dir), root)


def stream_desk_requests(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply desk requests as they arrive; returns every request's outcome."""
    root = out or _out(spark, "stream_desk_requests")
    return desk_feed.apply_desk_feed(load_library(spark, tables_dir), _desk_stream(spark, tables_dir), root)


# --- late-return risk ----------------------------------------------------------------


def late_return_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the late-return model, save it with its holdout AUC, score open loans."""
    lib = load_library(spark, tables_dir)
    out = _out(spark, "late_return_risk_scores")
    trained = risk.train_late_return_model(lib, save_to=f"{out}/model")
    spark.createDataFrame(
        [(trained.holdout_auc, trained.holdout_loans)], "holdout_auc double, holdout_loans bigint"
    ).write.parquet(f"{out}/metrics")
    return save_table(risk.score_open_loans(lib, trained), out, "late_return_scores")


# --- collection planning --------------------------------------------------------------


def category_monthly_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per category and month with the month-over-month change."""
    return analytics.category_monthly_loans(load_library(spark, tables_dir))


def book_copy_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue requests per book and month, issued and refused as unavailable."""
    lib = load_library(spark, tables_dir)
    applied = circulation.apply_desk_requests(lib, read_table(spark, tables_dir, "desk_requests"))
    return circulation.book_copy_demand(applied.outcomes)


def branch_daily_desk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Desk requests per branch, day, hour and outcome, to staff the desks at peak hours."""
    lib, log = load_library(spark, tables_dir), read_table(spark, tables_dir, "desk_requests")
    return circulation.branch_desk_load(lib, log, circulation.apply_desk_requests(lib, log).outcomes)


def member_overdue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's overdue episodes with days and fine, for fair-use reviews."""
    return fines.member_overdue_history(load_library(spark, tables_dir))


def book_demand_forecast(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Expected loans of each book from July to September 2024; saves the errors of the same method a quarter earlier."""
    lib, out = load_library(spark, tables_dir), out or _out(spark, "book_demand_forecast")
    errors = forecast.forecast_errors(forecast.forecast_loans(lib, "2024-04-01"))
    spark.createDataFrame(
        [(errors.absolute, errors.total, errors.loans)], "absolute_error double, total_error double, loans long").write.parquet(f"{out}/errors")
    return save_table(forecast.forecast_loans(lib, "2024-07-01").select("isbn", "expected_loans"), out, "forecast")
