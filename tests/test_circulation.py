"""Bulk request processing against a plain sequential model of the desk rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lendlake.functions.dates import as_date
from lendlake.plans import circulation
from lendlake.sources.tables import DESK_REQUESTS, LIBRARY_SCHEMAS, Library, load_library

ISSUED = "Book records added successfully for book isbn : "
UNAVAILABLE = "Sorry to inform you the book you have requested is unavailable book_isbn: "
RETURNED = "Thank you for returning the book: "


def _rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def sequential_model(tables: dict[str, list[dict]], requests: list[dict], ops: tuple[str, ...], arrival=False):
    """Apply requests one by one, exactly as a desk would (in seq order, or in
    arrival order: received_at, then seq)."""
    statuses: dict[str, set] = {}
    for b in tables["books"]:
        statuses.setdefault(b["isbn"], set()).add(b["status"])
    avail = {isbn: s == {"yes"} for isbn, s in statuses.items()}
    members = {m["member_id"] for m in tables["members"]}
    emps = {e["emp_id"] for e in tables["employees"]}
    stored_loans = {r["issued_id"]: (r["issued_book_isbn"], r["issued_book_name"]) for r in tables["issued_status"]}
    stored_returns = {r["return_id"] for r in tables["return_status"]}
    log_loans: dict[str, str] = {}
    used_issue, used_return = set(), set()
    first: dict[int, dict] = {}
    for r in requests:
        if r["seq"] not in first or r["received_at"] < first[r["seq"]]["received_at"]:
            first[r["seq"]] = r
    outcomes, new_loans, new_returns, status_change = [], [], [], {}
    order = sorted(first, key=(lambda q: (first[q]["received_at"], q)) if arrival else None)
    for seq in order:
        r = first[seq]
        op = r["op"].strip().lower() if r["op"] is not None else None
        if op not in ops:
            if len(ops) > 1:
                outcomes.append((seq, op, r["issued_id"], None, "invalid_op", None))
            continue
        day = r["requested_at"].astimezone(dt.timezone.utc).date()
        if op == "issue":
            iid, isbn = r["issued_id"], r["issued_book_isbn"]
            carried = iid in used_issue
            if iid is not None:
                used_issue.add(iid)
            if isbn is None or isbn not in avail or not avail[isbn]:
                out = "unavailable"
            elif iid is None or len(iid) > 50 or iid in stored_loans or carried:
                out = "invalid_id"
            elif (r["issued_member_id"] is not None and r["issued_member_id"] not in members) or (
                r["issued_emp_id"] is not None and r["issued_emp_id"] not in emps
            ):
                out = "invalid_reference"
            else:
                out = "issued"
                avail[isbn] = False
                status_change[isbn] = "no"
                log_loans[iid] = isbn
                new_loans.append((iid, r["issued_member_id"], None, day, isbn, r["issued_emp_id"]))
            msg = (ISSUED + isbn) if out == "issued" else (
                (UNAVAILABLE + isbn) if out == "unavailable" and isbn is not None else None
            )
            outcomes.append((seq, op, iid, isbn, out, msg))
        else:
            rid, iid = r["return_id"], r["issued_id"]
            carried = rid in used_return
            if rid is not None:
                used_return.add(rid)
            if iid in stored_loans:
                isbn, name = stored_loans[iid]
            elif iid in log_loans:
                isbn, name = log_loans[iid], None
            else:
                isbn, name = None, None
            exists = iid is None or iid in stored_loans or iid in log_loans
            if rid is None or len(rid) > 50 or rid in stored_returns or carried:
                out, msg = "invalid_id", None
            elif not exists:
                out, msg = "invalid_reference", None
            else:
                out, msg = "returned", RETURNED + (name if name is not None else "Unknown")
                new_returns.append((rid, iid, None, day, None, r["book_quality"]))
                if isbn is not None and isbn in avail:
                    avail[isbn] = True
                    status_change[isbn] = "yes"
            outcomes.append((seq, op, iid, isbn, out, msg))
    books = [
        tuple({**b, "status": status_change.get(b["isbn"], b["status"])}.values()) for b in tables["books"]
    ]
    return outcomes, new_loans, new_returns, books


TABLES = ("books", "branch", "employees", "members", "issued_status", "return_status")


def _load_rows(tables_dir: str) -> dict[str, list[dict]]:
    return {t: _rows(f"{tables_dir}/{t}.parquet") for t in (*TABLES, "desk_requests")}


def _check(spark, lib: Library, rows: dict, requests_df, requests_rows, ops):
    applied = circulation.apply_requests(lib, requests_df, ops)
    want_out, want_loans, want_returns, want_books = sequential_model(rows, requests_rows, ops)
    got_out = sorted(
        tuple(r) for r in applied.outcomes.select("seq", "op", "issued_id", "isbn", "outcome", "message").collect()
    )
    assert got_out == sorted(want_out)
    base_loans = Counter(tuple(r.values()) for r in rows["issued_status"])
    got_loans = Counter(tuple(r) for r in applied.issued_status.collect())
    assert got_loans - base_loans == Counter(want_loans)
    base_returns = Counter(tuple(r.values()) for r in rows["return_status"])
    got_returns = Counter(tuple(r) for r in applied.return_status.collect())
    assert got_returns - base_returns == Counter(want_returns)
    assert Counter(tuple(r) for r in applied.books.collect()) == Counter(want_books)
    return want_out


@pytest.mark.parametrize("ops", [("issue",), ("return",), ("issue", "return")])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_requests_match_sequential_model(spark, scale, ops):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = _load_rows(tables_dir)
    lib = load_library(spark, tables_dir)
    requests_df = spark.read.parquet(f"{tables_dir}/desk_requests.parquet")
    want = _check(spark, lib, rows, requests_df, rows["desk_requests"], ops)
    if scale != "odd":
        assert len({o[4] for o in want}) >= 3


def _req(seq, op, minute, **kw):
    t = dt.datetime(2024, 7, 1, 10, minute, tzinfo=dt.timezone.utc)
    base = dict(seq=seq, op=op, issued_id=None, issued_member_id=None, issued_book_isbn=None,
                issued_emp_id=None, return_id=None, book_quality=None, requested_at=t, received_at=t)
    base.update(kw)
    return base


def test_chained_returns_of_loans_issued_in_the_log(spark):
    # made-up rows: one book lent, returned and lent again inside the same log
    rows = {
        "books": [dict(isbn="B1", book_title="T", category="C", rental_price=None, status="yes", author=None,
                       publisher=None),
                  dict(isbn="B2", book_title="U", category="C", rental_price=None, status="damaged", author=None,
                       publisher=None)],
        "branch": [], "employees": [dict(emp_id="E1", emp_name="N", position="P", salary=None, branch_id=None)],
        "members": [dict(member_id="M1", member_name="A", member_address=None, reg_date=None)],
        "issued_status": [dict(issued_id="L0", issued_member_id="M1", issued_book_name="U",
                               issued_date=as_date("2024-01-01"), issued_book_isbn="B2", issued_emp_id="E1")],
        "return_status": [],
    }
    reqs = [
        _req(1, "issue", 1, issued_id="N1", issued_member_id="M1", issued_book_isbn="B1", issued_emp_id="E1"),
        _req(2, " Issue ", 2, issued_id="N2", issued_member_id="M1", issued_book_isbn="B1"),  # out: refused
        _req(3, "return", 3, issued_id="N2", return_id="R1"),  # loan N2 never existed
        _req(4, "return", 4, issued_id="N1", return_id="R2", book_quality="Good"),
        _req(5, "issue", 5, issued_id="N3", issued_member_id="M9", issued_book_isbn="B1"),  # unknown member
        _req(6, "issue", 6, issued_id="N4", issued_book_isbn="B1"),
        _req(7, "RETURN", 7, issued_id="N4", return_id="R3"),
        _req(8, "issue", 8, issued_id="N5", issued_book_isbn="B1"),
        _req(9, "issue", 9, issued_id="N6", issued_book_isbn="B2"),  # damaged: unavailable
        _req(10, "return", 10, issued_id="L0", return_id="R4"),  # stored loan: book back to yes
        _req(11, "issue", 11, issued_id="N6", issued_book_isbn="B2"),  # id carried by seq 9
        _req(12, "issue", 12, issued_id="N7", issued_book_isbn="B2"),
        _req(13, "lend", 13, issued_id="N8"),
        _req(13, "lend", 14, issued_id="N8"),  # delivered twice
        _req(14, "return", 15, issued_id=None, return_id="R5"),
        _req(15, "return", 16, issued_id="N1", return_id="R2"),  # return id reused
    ]
    lib = Library(**{t: spark.createDataFrame([tuple(r.values()) for r in rows[t]], LIBRARY_SCHEMAS[t])
                     for t in TABLES})
    df = spark.createDataFrame([tuple(r.values()) for r in reqs], DESK_REQUESTS)
    want = _check(spark, lib, rows, df, reqs, ("issue", "return"))
    outcomes = {o[0]: o[4] for o in want}
    assert outcomes == {
        1: "issued", 2: "unavailable", 3: "invalid_reference", 4: "returned", 5: "invalid_reference",
        6: "issued", 7: "returned", 8: "issued", 9: "unavailable", 10: "returned", 11: "invalid_id",
        12: "issued", 13: "invalid_op", 14: "returned", 15: "invalid_id",
    }


def test_long_chains_settle_in_few_rounds(spark, monkeypatch):
    # Two made-up books, each lent and returned over and over; the second one never was there at first.
    steps = 600
    books = [dict(isbn=isbn, book_title="T", category="C", rental_price=None, status=status, author=None, publisher=None)
             for isbn, status in (("B1", "yes"), ("B2", "no"))]
    rows = {"books": books} | {name: [] for name in TABLES[1:]}
    reqs = []
    for i in range(steps):
        for isbn in ("B1", "B2"):
            reqs.append(_req(len(reqs), "issue", 1, issued_id=f"{isbn}-{i}", issued_book_isbn=isbn))
            reqs.append(_req(len(reqs), "return", 1, issued_id=f"{isbn}-{i}", return_id=f"R{len(reqs)}"))
            if i % 7 == 3:  # an older loan comes back a second time: the next issue then has two ways to be accepted
                reqs.append(_req(len(reqs), "return", 1, issued_id=f"{isbn}-{i - 2}", return_id=f"R{len(reqs)}"))
    rounds = []
    staged = circulation.stage
    monkeypatch.setattr(circulation, "stage", lambda df, label: rounds.append(label) or staged(df, label))
    lib = Library(**{t: spark.createDataFrame([tuple(r.values()) for r in rows[t]], LIBRARY_SCHEMAS[t]) for t in TABLES})
    want = _check(spark, lib, rows, spark.createDataFrame([tuple(r.values()) for r in reqs], DESK_REQUESTS), reqs, ("issue", "return"))
    assert Counter(o[4] for o in want)["issued"] == steps
    assert rounds.count("edges") <= 16


def test_book_copy_demand_matches_model(spark, sf001):
    import datetime as dt
    from collections import defaultdict

    from lendlake import jobs

    rows = _load_rows(sf001)
    outcomes, _, _, _ = sequential_model(rows, rows["desk_requests"], ("issue", "return"))
    when = {}
    for r in rows["desk_requests"]:
        if r["seq"] not in when or r["received_at"] < when[r["seq"]][1]:
            when[r["seq"]] = (r["requested_at"], r["received_at"])
    want = defaultdict(lambda: [0, 0, 0])
    for seq, op, _, isbn, out, _ in outcomes:
        if op == "issue" and isbn is not None:
            day = when[seq][0].astimezone(dt.timezone.utc).date()
            key = (isbn, day.replace(day=1))
            want[key][0] += 1
            want[key][1] += out == "issued"
            want[key][2] += out == "unavailable"
    got = {(r.isbn, r.month): [r.requests, r.issued, r.unavailable] for r in jobs.book_copy_demand(spark, sf001).collect()}
    assert got == dict(want) and len(got) > 0
