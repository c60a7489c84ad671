"""Bulk issue and return processing for the desk-request log.

The desks send requests one at a time; the library applies them in ``seq``
order, each request seeing the effect of the earlier ones.  This module
applies a whole log as a handful of Spark jobs instead of one request at a
time.

Rules (first matching rule wins):

* issue - ``unavailable`` if the ISBN is null, unknown, or not exactly
  ``yes`` at that point (an ISBN whose book rows disagree is not ``yes``);
  ``invalid_id`` if the new loan id is null, over 50 characters, already a
  loan, or carried by an earlier issue request; ``invalid_reference`` if a
  non-null member or employee is unknown; else ``issued``: a loan is added
  (no title, dated the UTC day of the request) and the ISBN goes to ``no``.
* return - ``invalid_id`` if the new return id is null, over 50 characters,
  already a return, or carried by an earlier return request;
  ``invalid_reference`` if a non-null loan id names no loan at that point (a
  loan issued earlier in the log exists only if its issue was ``issued``);
  else ``returned``: a return row is added and every book row of the loan's
  ISBN goes to ``yes``.
* anything else - ``invalid_op``.  A refused request changes nothing.

How it is computed.  Id and reference checks do not depend on the book
state, so they are joins and grouped ``min(seq)`` aggregates.  The only
sequential state is one bit per ISBN: *available* or not.  Every valid issue
leaves the book unavailable (it was accepted, or refused because the book
was already out), so a valid issue is accepted exactly when an effective
return (or, before the first issue, the stored ``yes``) lies in the *gap*
since the previous valid issue of the same ISBN.  Each request's gap is the
``seq`` of the last valid issue before it - a prefix maximum computed per
(ISBN, seq range) and merged over range summaries, so a best-selling book
never lands whole in one task.  The one true chain is a return of a loan
issued earlier in the same log: it is effective only if that issue was
accepted.  Those return -> issue links are few; pointer doubling over them
(written to the shared folder every round) settles every issue's acceptance.

Loans and returns are far more than a log names.  A filter of the log's ids is
applied while they are scanned, so that only rows that may match are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import utc_date
from lendlake.functions.grouping import likely_matches
from lendlake.functions.text import normal_op, too_long
from lendlake.operators.requests import dedupe_requests
from lendlake.session import shared_root, stage
from lendlake.sources.tables import BOOKS, ISSUED_STATUS, MAX_KEY_LENGTH, RETURN_STATUS, Library

ISSUE = "issue"
RETURN = "return"

#: Messages shown at the desk (the text the library's procedures print).
ISSUED_MESSAGE = "Book records added successfully for book isbn : "
UNAVAILABLE_MESSAGE = "Sorry to inform you the book you have requested is unavailable book_isbn: "
RETURNED_MESSAGE = "Thank you for returning the book: "
UNKNOWN_TITLE = "Unknown"

#: Width of the seq ranges a per-book prefix scan is cut into.
SEQ_BUCKET = 1 << 16

#: Columns of :attr:`AppliedRequests.outcomes`.
OUTCOME_COLUMNS = ["seq", "op", "issued_id", "isbn", "outcome", "message", "requested_at", "received_at"]


@dataclass(frozen=True)
class AppliedRequests:
    """Outcome of applying a request log: one outcome row per distinct seq,
    the library's next loans, returns and books, and what is new in them
    (``new_status`` has the last status given to each ISBN that changed)."""

    outcomes: DataFrame
    issued_status: DataFrame
    return_status: DataFrame
    books: DataFrame
    new_loans: DataFrame
    new_returns: DataFrame
    new_status: DataFrame

    def library(self, lib: Library) -> Library:
        return lib.replace(
            issued_status=self.issued_status, return_status=self.return_status, books=self.books
        )


def _flag(df: DataFrame, key: str, name: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null keys of ``df`` with a true flag column, for left joins."""
    col = F.col(key).alias(alias or key)
    return df.select(col).where(F.col(alias or key).isNotNull()).distinct().withColumn(name, F.lit(True))


def last_before(df: DataFrame, key: str, order: str, value: Column, out: str, width: int = SEQ_BUCKET) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows (by ``order``) of the
    same ``key``; ``order`` must be unique within a key.

    The scan runs per (key, ``order // width``) range; each range's own
    maximum is then carried forward over the key's ranges (one summary row
    per range), so the work for one very busy key is spread over its ranges.
    """
    bucket = F.floor(F.col(order) / F.lit(width))
    inside = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_v", value).withColumn("_bucket", bucket).withColumn(
        "_inside", F.max("_v").over(inside)
    )
    ranges = scanned.groupBy(key, "_bucket").agg(F.max("_v").alias("_range_max"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select(key, "_bucket", F.max("_range_max").over(earlier).alias("_carried"))
    return (
        scanned.join(carried, [key, "_bucket"], "left")
        .withColumn(out, F.greatest("_inside", "_carried"))
        .drop("_v", "_bucket", "_inside", "_carried")
    )


def _accepted_through_returns(
    valid_issues: DataFrame, edges: DataFrame
) -> DataFrame:
    """Valid issues accepted only because an in-log loan was returned.

    ``valid_issues`` has (isbn, seq, base): ``base`` is true when the issue's
    gap holds an unconditional return (or the stored ``yes``).  ``edges`` has
    (isbn, src, tgt): a return of the loan issued by ``src`` lies in the gap
    of issue ``tgt``.  An issue is accepted when its base holds or some
    incoming edge comes from an accepted issue.

    Each round looks at where the edges come from.  An accepted source settles its
    target, and a refused one drops out.  A source that waits for a single
    other issue is replaced by that one, so edges reach twice as far every
    time and the rounds grow with the logarithm of the longest chain.
    """
    accepted = valid_issues.where(F.col("base")).select("isbn", "seq")
    waiting = edges.select("isbn", "tgt", "src").distinct().join(
        accepted.withColumnRenamed("seq", "tgt"), ["isbn", "tgt"], "left_anti")
    reached = accepted.limit(0)
    waiting = stage(waiting, "edges")
    while not waiting.isEmpty():  # edges only run forward in ``seq``, so the first ones settle each time
        sources = waiting.groupBy("isbn", F.col("tgt").alias("src")).agg(
            F.lit(True).alias("waits"), F.when(F.count(F.lit(1)) == 1, F.min("src")).alias("only"))
        settled = accepted.unionByName(reached).select("isbn", F.col("seq").alias("src"), F.lit(True).alias("settled"))
        moved = stage(
            waiting.join(settled, ["isbn", "src"], "left").join(sources, ["isbn", "src"], "left")
            .where(F.col("settled") | F.col("waits"))
            .select("isbn", "tgt", F.when(F.col("settled").isNull(), F.coalesce("only", "src")).alias("src")).distinct(),
            "edges",
        )
        new = moved.where(F.col("src").isNull()).select("isbn", F.col("tgt").alias("seq"))
        reached = reached.unionByName(new)
        waiting = moved.where(F.col("src").isNotNull()).join(new.withColumnRenamed("seq", "tgt"), ["isbn", "tgt"], "left_anti")
    return reached


def _availability(
    issues: DataFrame, rets: DataFrame, book_state: DataFrame, *, with_returns: bool
) -> tuple[DataFrame, DataFrame]:
    """Per request on a known book: was the book available just before it?

    Returns ``(decided, accepted)``: ``decided`` has seq, available and
    src_accepted (for a return of a loan issued in the log: was that issue
    accepted); ``accepted`` lists the accepted valid issues (isbn, seq).
    Without returns in the log there are no return links to settle.
    """
    events = (
        issues.where(F.col("kind") != F.lit("no_book")).select(
            F.col("issued_book_isbn").alias("isbn"), "seq", "kind", F.lit(None).cast("bigint").alias("src")
        )
        .unionByName(
            rets.where(~F.col("rid_bad") & (F.col("rkind") == F.lit("stored_loan")) & F.col("loan_book_known"))
            .select(F.col("loan_isbn").alias("isbn"), "seq", F.lit("return").alias("kind"),
                    F.lit(None).cast("bigint").alias("src"))
        )
        .unionByName(
            rets.where(~F.col("rid_bad") & (F.col("rkind") == F.lit("log_loan"))).select(
                F.col("cand_isbn").alias("isbn"), "seq", F.lit("log_return").alias("kind"),
                F.col("cand_seq").alias("src"),
            )
        )
    )
    events = last_before(
        events, "isbn", "seq", F.when(F.col("kind") == F.lit("valid"), F.col("seq")), "prev_valid"
    ).withColumn("gap", F.coalesce("prev_valid", F.lit(-1).cast("bigint")))
    events = stage(events, "events")

    stored_yes = book_state.where(F.col("all_yes")).select("isbn", F.lit(-1).cast("bigint").alias("gap"))
    base_gaps = (
        events.where(F.col("kind") == F.lit("return")).select("isbn", "gap").unionByName(stored_yes)
        .distinct().withColumn("base", F.lit(True))
    )
    valid = events.where(F.col("kind") == F.lit("valid")).select("isbn", "seq", "gap").join(
        base_gaps, ["isbn", "gap"], "left"
    ).withColumn("base", F.coalesce("base", F.lit(False)))
    edges = events.where(F.col("kind") == F.lit("log_return")).select("isbn", "gap", "src").join(
        valid.select("isbn", "gap", F.col("seq").alias("tgt")), ["isbn", "gap"]
    ).select("isbn", "src", "tgt")
    if with_returns:
        reached = _accepted_through_returns(valid, edges)
    else:
        reached = valid.sparkSession.createDataFrame([], "isbn string, seq bigint")
    accepted = (
        valid.where(F.col("base")).select("isbn", "seq").unionByName(reached.select("isbn", "seq"))
        .withColumn("accepted", F.lit(True))
    )

    effective_sets = events.where(F.col("kind") == F.lit("return")).select("isbn", "gap", "seq").unionByName(
        events.where(F.col("kind") == F.lit("log_return"))
        .join(accepted.select("isbn", F.col("seq").alias("src")), ["isbn", "src"], "left_semi")
        .select("isbn", "gap", "seq")
    )
    first_set = effective_sets.groupBy("isbn", "gap").agg(F.min("seq").alias("first_set"))
    decided = (
        events.join(first_set, ["isbn", "gap"], "left")
        .join(book_state.select("isbn", "all_yes"), "isbn", "left")
        .join(accepted.select("isbn", F.col("seq").alias("src"), F.col("accepted").alias("src_accepted")),
              ["isbn", "src"], "left")
        .withColumn(
            "available",
            ((F.col("gap") == -1) & F.col("all_yes")) | F.coalesce(F.col("first_set") < F.col("seq"), F.lit(False)),
        )
        .select("seq", "available", F.coalesce("src_accepted", F.lit(False)).alias("src_accepted"))
    )

    return decided, accepted


def apply_requests(
    lib: Library,
    requests: DataFrame,
    ops: tuple[str, ...] = (ISSUE, RETURN),
    *,
    deduplicate: bool = True,
    prior_issue_ids: DataFrame | None = None,
    prior_return_ids: DataFrame | None = None,
) -> AppliedRequests:
    """Apply the requests whose normalised op is in ``ops`` in seq order.

    With both ops, requests of any other op are reported as ``invalid_op``;
    with one op, only that op's requests are reported.  ``deduplicate=False``
    takes ``requests`` as already holding each seq once.  ``prior_issue_ids``
    and ``prior_return_ids`` name ids carried by requests applied before this
    log (a stream's earlier batches); they count as used.
    """
    spark = requests.sparkSession
    shared_root(spark)  # checkpoints below need the shared folder
    base = stage(dedupe_requests(requests), "requests") if deduplicate else requests
    reqs = base.withColumn("op_n", normal_op("op"))
    no_ids = spark.createDataFrame([], "id string")
    prior_issue = (prior_issue_ids if prior_issue_ids is not None else no_ids).toDF("issued_id")
    prior_return = (prior_return_ids if prior_return_ids is not None else no_ids).toDF("return_id")
    if len(ops) == 1:
        reqs = reqs.where(F.col("op_n") == F.lit(ops[0]))
    issues = reqs.where(F.col("op_n") == F.lit(ISSUE)) if ISSUE in ops else reqs.limit(0)
    rets = reqs.where(F.col("op_n") == F.lit(RETURN)) if RETURN in ops else reqs.limit(0)
    others = reqs.where(~F.coalesce(F.col("op_n").isin(*ops), F.lit(False)))

    book_state = lib.books.groupBy("isbn").agg(
        (F.count(F.lit(1)) == F.count(F.when(F.col("status") == F.lit("yes"), F.lit(1)))).alias("all_yes")
    )
    # New loan ids are rarely stored ones, so issues and returns have a filter each.
    taken_ids = _flag(likely_matches(lib.issued_status, "issued_id", issues), "issued_id", "loan_exists")
    loans = likely_matches(lib.issued_status, "issued_id", rets).select(
        "issued_id", F.col("issued_book_isbn").alias("loan_isbn"), F.col("issued_book_name").alias("loan_name")
    ).distinct().withColumn("loan_exists", F.lit(True))

    # --- issue requests: checks that do not depend on the book state --------
    first_issue = issues.where(F.col("issued_id").isNotNull()).groupBy("issued_id").agg(
        F.min("seq").alias("first_seq")
    )
    issues = (
        issues.join(first_issue, "issued_id", "left")
        .join(taken_ids, "issued_id", "left")
        .join(_flag(prior_issue, "issued_id", "prior_issue"), "issued_id", "left")
        .join(_flag(lib.members, "member_id", "member_known", "issued_member_id"), "issued_member_id", "left")
        .join(_flag(lib.employees, "emp_id", "emp_known", "issued_emp_id"), "issued_emp_id", "left")
        .join(book_state.withColumnRenamed("isbn", "issued_book_isbn"), "issued_book_isbn", "left")
    )
    id_bad = (
        F.col("issued_id").isNull() | too_long("issued_id", MAX_KEY_LENGTH)
        | F.col("loan_exists").isNotNull() | (F.col("seq") > F.col("first_seq"))
        | F.col("prior_issue").isNotNull()
    )
    ref_bad = (F.col("issued_member_id").isNotNull() & F.col("member_known").isNull()) | (
        F.col("issued_emp_id").isNotNull() & F.col("emp_known").isNull()
    )
    issues = issues.withColumn(
        "kind",
        F.when(F.col("all_yes").isNull(), F.lit("no_book"))
        .when(~F.coalesce(id_bad, F.lit(False)) & ~F.coalesce(ref_bad, F.lit(False)), F.lit("valid"))
        .otherwise(F.lit("invalid")),
    ).withColumn(
        "refusal", F.when(F.coalesce(id_bad, F.lit(False)), F.lit("invalid_id")).otherwise(F.lit("invalid_reference"))
    )
    issues = stage(issues, "issue_requests")

    # --- return requests ------------------------------------------------------
    first_return = rets.where(F.col("return_id").isNotNull()).groupBy("return_id").agg(
        F.min("seq").alias("first_seq")
    )
    candidates = issues.where(F.col("seq") == F.col("first_seq")).select(
        "issued_id", F.col("seq").alias("cand_seq"), F.col("kind").alias("cand_kind"),
        F.col("issued_book_isbn").alias("cand_isbn"),
    )
    rets = (
        rets.join(first_return, "return_id", "left")
        .join(_flag(likely_matches(lib.return_status, "return_id", rets), "return_id", "return_exists"), "return_id", "left")
        .join(_flag(prior_return, "return_id", "prior_return"), "return_id", "left")
        .join(loans, "issued_id", "left")
        .join(candidates, "issued_id", "left")
        .join(book_state.select(F.col("isbn").alias("loan_isbn"), F.lit(True).alias("loan_book_known")),
              "loan_isbn", "left")
    )
    rid_bad = (
        F.col("return_id").isNull() | too_long("return_id", MAX_KEY_LENGTH)
        | F.col("return_exists").isNotNull() | (F.col("seq") > F.col("first_seq"))
        | F.col("prior_return").isNotNull()
    )
    in_log = F.col("loan_exists").isNull() & (F.col("cand_kind") == F.lit("valid")) & (
        F.col("cand_seq") < F.col("seq")
    )
    rets = rets.withColumn("rid_bad", F.coalesce(rid_bad, F.lit(False))).withColumn(
        "rkind",
        F.when(F.col("issued_id").isNull(), F.lit("no_loan"))
        .when(F.col("loan_exists"), F.lit("stored_loan"))
        .when(F.coalesce(in_log, F.lit(False)), F.lit("log_loan"))
        .otherwise(F.lit("unknown_loan")),
    )
    rets = stage(rets, "return_requests")

    # --- per-ISBN availability --------------------------------------------------
    if ISSUE in ops:
        decided, accepted = _availability(issues, rets, book_state, with_returns=RETURN in ops)
    else:
        # Returns never depend on availability: nothing to settle.
        decided = spark.createDataFrame([], "seq bigint, available boolean, src_accepted boolean")
        accepted = spark.createDataFrame([], "isbn string, seq bigint, accepted boolean")

    # --- outcomes ---------------------------------------------------------------
    issue_out = issues.join(decided, "seq", "left").select(
        *[c for c in ("seq", "op_n", "issued_id", "requested_at", "received_at")],
        F.col("issued_book_isbn").alias("isbn"),
        F.when(F.col("kind") == F.lit("no_book"), F.lit("unavailable"))
        .when(~F.col("available"), F.lit("unavailable"))
        .when(F.col("kind") == F.lit("valid"), F.lit("issued"))
        .otherwise(F.col("refusal")).alias("outcome"),
        "issued_member_id", "issued_emp_id", F.lit(None).cast("string").alias("loan_name"),
    )
    returned_ok = (F.col("rkind").isin("no_loan", "stored_loan")) | (
        (F.col("rkind") == F.lit("log_loan")) & F.col("src_accepted")
    )
    loan_found = (F.col("rkind") == F.lit("stored_loan")) | (
        (F.col("rkind") == F.lit("log_loan")) & F.col("cand_accepted")
    )
    cand_accepted = accepted.select(F.col("seq").alias("cand_seq"), F.col("accepted").alias("cand_accepted"))
    return_out = (
        rets.join(decided, "seq", "left")
        .join(cand_accepted, "cand_seq", "left")
        .withColumn("src_accepted", F.coalesce("src_accepted", F.lit(False)))
        .withColumn("cand_accepted", F.coalesce("cand_accepted", F.lit(False)))
        .select(
            "seq", "op_n", "issued_id", "requested_at", "received_at",
            F.when(F.col("rkind") == F.lit("stored_loan"), F.col("loan_isbn"))
            .when(loan_found, F.col("cand_isbn")).alias("isbn"),
            F.when(F.col("rid_bad"), F.lit("invalid_id"))
            .when(returned_ok, F.lit("returned"))
            .otherwise(F.lit("invalid_reference")).alias("outcome"),
            "return_id", "book_quality", "loan_name",
        )
    )
    other_out = others.select(
        "seq", "op_n", "issued_id", "requested_at", "received_at",
        F.lit(None).cast("string").alias("isbn"), F.lit("invalid_op").alias("outcome"),
    )
    message = (
        F.when(F.col("outcome") == F.lit("issued"), F.concat(F.lit(ISSUED_MESSAGE), F.col("isbn")))
        .when(F.col("outcome") == F.lit("unavailable"), F.concat(F.lit(UNAVAILABLE_MESSAGE), F.col("isbn")))
        .when(
            F.col("outcome") == F.lit("returned"),
            F.concat(F.lit(RETURNED_MESSAGE), F.coalesce(F.col("loan_name"), F.lit(UNKNOWN_TITLE))),
        )
    )
    issue_out = stage(issue_out, "issue_outcomes")
    return_out = stage(return_out, "return_outcomes")
    outcomes = (
        issue_out.select("seq", "op_n", "issued_id", "isbn", "outcome", "loan_name", "requested_at", "received_at")
        .unionByName(return_out.select("seq", "op_n", "issued_id", "isbn", "outcome", "loan_name",
                                       "requested_at", "received_at"))
        .unionByName(other_out.withColumn("loan_name", F.lit(None).cast("string")))
        .select("seq", F.col("op_n").alias("op"), "issued_id", "isbn", "outcome", message.alias("message"),
                "requested_at", "received_at")
    )

    # --- next tables -------------------------------------------------------------
    new_loans = issue_out.where(F.col("outcome") == F.lit("issued")).select(
        "issued_id", "issued_member_id", F.lit(None).cast("string").alias("issued_book_name"),
        utc_date("requested_at").alias("issued_date"), F.col("isbn").alias("issued_book_isbn"), "issued_emp_id",
    )
    new_returns = return_out.where(F.col("outcome") == F.lit("returned")).select(
        "return_id", "issued_id", F.lit(None).cast("string").alias("return_book_name"),
        utc_date("requested_at").alias("return_date"), F.lit(None).cast("string").alias("return_book_isbn"),
        "book_quality",
    )
    changes = (
        issue_out.where(F.col("outcome") == F.lit("issued")).select("isbn", "seq", F.lit("no").alias("new_status"))
        .unionByName(
            return_out.where((F.col("outcome") == F.lit("returned")) & F.col("isbn").isNotNull())
            .select("isbn", "seq", F.lit("yes").alias("new_status"))
        )
        .groupBy("isbn").agg(F.max_by("new_status", "seq").alias("new_status"))
    )
    books = lib.books.join(changes, "isbn", "left").withColumn(
        "status", F.coalesce("new_status", "status")
    ).select(*BOOKS.fieldNames())
    return AppliedRequests(
        outcomes=outcomes,
        issued_status=lib.issued_status.select(*ISSUED_STATUS.fieldNames()).unionByName(new_loans),
        return_status=lib.return_status.select(*RETURN_STATUS.fieldNames()).unionByName(new_returns),
        books=books,
        new_loans=new_loans,
        new_returns=new_returns,
        new_status=changes,
    )


def issue_books(lib: Library, requests: DataFrame) -> AppliedRequests:
    """Apply the issue requests of a log (returns are ignored)."""
    return apply_requests(lib, requests, (ISSUE,))


def return_books(lib: Library, requests: DataFrame) -> AppliedRequests:
    """Apply the return requests of a log (issues are ignored)."""
    return apply_requests(lib, requests, (RETURN,))


def apply_desk_requests(lib: Library, requests: DataFrame) -> AppliedRequests:
    """Apply a mixed log of issues and returns."""
    return apply_requests(lib, requests, (ISSUE, RETURN))


def outcome_daily_counts(outcomes: DataFrame) -> DataFrame:
    """Requests per UTC request day, normalised op and outcome."""
    return outcomes.groupBy(utc_date("requested_at").alias("day"), "op", "outcome").agg(
        F.count(F.lit(1)).alias("requests")
    )


def book_copy_demand(outcomes: DataFrame) -> DataFrame:
    """Per ISBN and UTC request month: issue requests, how many were issued
    and how many were refused because the book was out - the titles that
    need more copies."""
    issues = outcomes.where((F.col("op") == F.lit(ISSUE)) & F.col("isbn").isNotNull())
    return issues.groupBy("isbn", F.trunc(utc_date("requested_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("outcome") == F.lit("issued"), F.lit(1))).alias("issued"),
        F.count(F.when(F.col("outcome") == F.lit("unavailable"), F.lit(1))).alias("unavailable"),
    )


def branch_desk_load(lib: Library, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Requests per branch, UTC day and hour of the request, and outcome.

    A request belongs to the branch of its employee.  A return request has the
    employee of the loan it names, if that loan was there by then: stored
    before, or issued earlier in the log.
    """
    asked = dedupe_requests(requests).select("seq", F.col("issued_emp_id").alias("own_emp"))
    done = outcomes.select("seq", "op", "issued_id", "outcome", "requested_at").join(asked, "seq")
    named = done.where(F.col("op") == F.lit(RETURN)).select("issued_id").distinct()
    stored = likely_matches(lib.issued_status, "issued_id", named).join(named, "issued_id", "left_semi").select(
        "issued_id", F.lit(None).cast("long").alias("since"), F.col("issued_emp_id").alias("loan_emp"))
    new = done.where(F.col("outcome") == F.lit("issued")).select(
        "issued_id", F.col("seq").alias("since"), F.col("own_emp").alias("loan_emp"))
    loans = stored.unionByName(new).groupBy("issued_id").agg(F.min(F.struct("since", "loan_emp")).alias("loan"))
    there = F.col("loan.since").isNull() | (F.col("loan.since") < F.col("seq"))
    employee = F.when(F.col("op") == F.lit(RETURN), F.when(there, F.col("loan.loan_emp"))).otherwise(F.col("own_emp"))
    hour = F.pmod(F.floor(F.unix_micros("requested_at") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    per_employee = done.join(loans, "issued_id", "left").groupBy(
        employee.alias("emp_id"), utc_date("requested_at").alias("day"), hour.alias("hour"), "outcome",
    ).agg(F.count(F.lit(1)).alias("requests"))
    branches = lib.employees.groupBy("emp_id").agg(F.min("branch_id").alias("branch_id"))
    return per_employee.join(branches, "emp_id", "left").groupBy("branch_id", "day", "hour", "outcome").agg(
        F.sum("requests").alias("requests"))


_FIRST_DELIVERY_SQL = """
r AS (SELECT * FROM desk_requests QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY received_at) = 1)"""

#: Return requests alone: no outcome depends on the book state, so the rules
#: are one pass of joins.
RETURN_BOOKS_SQL = f"""
WITH {_FIRST_DELIVERY_SQL},
rr AS (SELECT * FROM r WHERE lower(trim(op)) = 'return'),
f AS (SELECT return_id, MIN(seq) AS first_seq FROM rr WHERE return_id IS NOT NULL GROUP BY return_id),
l AS (SELECT DISTINCT issued_id, issued_book_isbn, issued_book_name FROM issued_status),
o AS (
  SELECT rr.seq, rr.issued_id, l.issued_book_isbn AS isbn, l.issued_book_name AS name,
         CASE WHEN rr.return_id IS NULL OR length(rr.return_id) > 50
                   OR rr.return_id IN (SELECT return_id FROM return_status) OR rr.seq > f.first_seq
              THEN 'invalid_id'
              WHEN rr.issued_id IS NOT NULL AND l.issued_id IS NULL THEN 'invalid_reference'
              ELSE 'returned' END AS outcome
  FROM rr LEFT JOIN f ON f.return_id = rr.return_id LEFT JOIN l ON l.issued_id = rr.issued_id
)
SELECT seq, issued_id, isbn, outcome,
       CASE WHEN outcome = 'returned' THEN 'Thank you for returning the book: ' || COALESCE(name, 'Unknown') END
         AS message
FROM o
"""

#: Issue requests alone: a book stays available until its first valid
#: request, which is issued when every row of the book says exactly 'yes'.
ISSUE_BOOKS_SQL = f"""
WITH {_FIRST_DELIVERY_SQL},
ii AS (SELECT * FROM r WHERE lower(trim(op)) = 'issue'),
f AS (SELECT issued_id, MIN(seq) AS first_seq FROM ii WHERE issued_id IS NOT NULL GROUP BY issued_id),
b AS (SELECT isbn, bool_and(COALESCE(status = 'yes', FALSE)) AS all_yes FROM books GROUP BY isbn),
c AS (
  SELECT ii.seq, ii.issued_id, ii.issued_book_isbn, b.all_yes,
         (ii.issued_id IS NULL OR length(ii.issued_id) > 50
          OR ii.issued_id IN (SELECT issued_id FROM issued_status) OR ii.seq > f.first_seq) AS id_bad,
         ((ii.issued_member_id IS NOT NULL AND ii.issued_member_id NOT IN (SELECT member_id FROM members))
          OR (ii.issued_emp_id IS NOT NULL AND ii.issued_emp_id NOT IN (SELECT emp_id FROM employees))) AS ref_bad
  FROM ii LEFT JOIN f ON f.issued_id = ii.issued_id LEFT JOIN b ON b.isbn = ii.issued_book_isbn
),
v AS (
  SELECT issued_book_isbn, MIN(seq) AS first_valid FROM c
  WHERE all_yes IS NOT NULL AND NOT id_bad AND NOT ref_bad GROUP BY issued_book_isbn
),
o AS (
  SELECT c.seq, c.issued_id, c.issued_book_isbn AS isbn,
         CASE WHEN c.all_yes IS NULL OR NOT c.all_yes OR v.first_valid < c.seq THEN 'unavailable'
              WHEN c.id_bad THEN 'invalid_id' WHEN c.ref_bad THEN 'invalid_reference'
              ELSE 'issued' END AS outcome
  FROM c LEFT JOIN v ON v.issued_book_isbn = c.issued_book_isbn
)
SELECT seq, issued_id, isbn, outcome,
       CASE WHEN outcome = 'issued' THEN 'Book records added successfully for book isbn : ' || isbn
            WHEN outcome = 'unavailable'
              THEN 'Sorry to inform you the book you have requested is unavailable book_isbn: ' || isbn END
         AS message
FROM o
"""
