"""Streams over the desk feed against static computations of the same results."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from test_circulation import sequential_model

from lendlake import jobs
from lendlake.session import new_output_dir
from lendlake.sources.tables import load_library
from lendlake.streaming import desk_feed


def _local(path: str) -> str:
    return path.removeprefix("file:")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_counts_match_batch(spark, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = Counter(tuple(r) for r in jobs.desk_request_hourly_counts(spark, tables_dir).collect())
    want = Counter(tuple(r) for r in desk_feed.hourly_counts_batch(
        spark.read.parquet(f"{tables_dir}/desk_requests.parquet")).collect())
    assert got == want and len(got) > 0


def test_top_requested_books_within_error(spark, sf001):
    rows = pq.read_table(f"{sf001}/desk_requests.parquet").to_pylist()
    first = {}
    for r in rows:
        first.setdefault(r["seq"], r)
    exact = Counter(
        r["issued_book_isbn"] for r in first.values()
        if r["op"] is not None and r["op"].strip().lower() == "issue" and r["issued_book_isbn"] is not None
    )
    total = sum(exact.values())
    got = jobs.approx_top_requested_books(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1)) and 0 < len(got) <= 20
    for r in got:
        assert abs(r.requests - exact[r.isbn]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[19]
    must = {i for i, c in exact.items() if c > kth + 0.001 * total}
    assert must <= {r.isbn for r in got}


def _split_feed(tables_dir: str, folder: str, parts: int) -> None:
    table = pq.read_table(f"{tables_dir}/desk_requests.parquet")
    table = table.sort_by([("received_at", "ascending"), ("seq", "ascending")])
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        path = f"{folder}/desk_requests_{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        # files of a feed arrive one after another: give each a later
        # modification time, which is the order a file stream reads them in
        stamp = 1_700_000_000 + 60 * i
        os.utime(path, (stamp, stamp))


def test_feed_survives_restart_and_matches_arrival_order(spark, sf0001):
    rows = {t: pq.read_table(f"{sf0001}/{t}.parquet").to_pylist() for t in (
        "books", "branch", "employees", "members", "issued_status", "return_status", "desk_requests")}
    work = _local(new_output_dir(spark, "feed-test"))
    feed = f"{work}/feed"
    _split_feed(sf0001, f"{work}/all", 4)
    os.makedirs(feed)
    base = load_library(spark, sf0001)
    root = f"{work}/state"
    # first run sees half of the files, the second run resumes with the rest
    for name in sorted(os.listdir(f"{work}/all"))[:2]:
        os.link(f"{work}/all/{name}", f"{feed}/{name}")
    # compact after every other batch, so the resumed run starts from a snapshot
    desk_feed.apply_desk_feed(
        base, desk_feed.desk_request_stream(spark, feed, max_files_per_trigger=1), root, compact_every=2
    )
    for name in sorted(os.listdir(f"{work}/all"))[2:]:
        os.link(f"{work}/all/{name}", f"{feed}/{name}")
    outcomes = desk_feed.apply_desk_feed(
        base, desk_feed.desk_request_stream(spark, feed, max_files_per_trigger=1), root, compact_every=2
    )
    assert os.path.isdir(f"{root}/snapshot_index/batch_id=1") and os.path.isdir(f"{root}/snapshot/batch_id=3")
    want, want_loans, want_returns, want_books = sequential_model(
        rows, rows["desk_requests"], ("issue", "return"), arrival=True
    )
    got = sorted(tuple(r)[:6] for r in outcomes.collect())
    assert got == sorted(want)
    state = desk_feed.feed_state(base, root)
    base_loans = Counter(tuple(r.values()) for r in rows["issued_status"])
    assert Counter(tuple(r) for r in state.issued_status.collect()) - base_loans == Counter(want_loans)
    assert Counter(tuple(r) for r in state.books.collect()) == Counter(want_books)
