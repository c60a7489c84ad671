"""Replacing saved tables, and what changed between two states."""

from __future__ import annotations

from collections import Counter

import pytest

from lendlake import jobs
from lendlake.session import new_output_dir
from lendlake.sources.sinks import current_table, replace_table, table_changes


def test_changes_lead_from_one_state_to_the_other(spark):
    old = [(1, None), (1, None), (1, None), (2, "a"), (2, "a"), (3, "b")]
    new = [(1, None), (2, "a"), (2, "a"), (3, "c"), (None, None), (None, None)]
    frames = [spark.createDataFrame(rows, "k int, v string") for rows in (old, new)]
    changes = [tuple(r) for r in table_changes(*frames).collect()]
    state = Counter(old)
    state.subtract(r[:2] for r in changes if r[2] == "removed")
    state.update(r[:2] for r in changes if r[2] == "added")
    assert +state == Counter(new) and len(changes) == 6
    assert table_changes(frames[0], frames[0]).isEmpty()


def test_a_table_is_replaced_in_one_step(spark):
    root = new_output_dir(spark, "replace-test")
    with pytest.raises(ValueError, match="no table was saved"):
        current_table(spark, root, "t")
    first = replace_table(spark.range(3), root, "t")
    second = replace_table(current_table(spark, root, "t").where("id > 0"), root, "t")  # reads what it replaces
    assert first.count() == 3 and second.count() == 2
    with pytest.raises(Exception, match="broken"):
        replace_table(spark.range(9).selectExpr("if(id > 5, raise_error('broken'), id) as id"), root, "t")
    assert sorted(r.id for r in current_table(spark, root, "t").collect()) == [1, 2]
    assert replace_table(spark.range(1), root, "t").count() == current_table(spark, root, "t").count() == 1


def test_refreshed_reports(spark, sf0001):
    root = new_output_dir(spark, "refresh-test")
    changes = jobs.refresh_saved_reports(spark, sf0001, root)
    found = Counter(tuple(r) for r in changes.collect())
    assert set(changes.columns) == {"table_name", "key_value", "change"} and len({r[0] for r in found}) == 5
    for name in {r[0] for r in found}:
        old = Counter(str(r[0]) if r[0] is not None else None for r in spark.read.parquet(f"{root}/{name}/version=1").collect())
        new = Counter(str(r[0]) if r[0] is not None else None for r in current_table(spark, root, name).collect())
        old.subtract({k: n for (t, k, change), n in found.items() if t == name and change == "removed"})
        old.update({k: n for (t, k, change), n in found.items() if t == name and change == "added"})
        assert +old == +new
