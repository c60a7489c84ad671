"""CSV files with long records, read in blocks of any size, against Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile
from collections import Counter

import pytest

from lendlake.sources import csv_export, csv_files
from lendlake.sources.csv_records import read_records
from lendlake.sources.tables import BRANCH, CSV_LAYOUTS, load_library
from lendlake.session import new_output_dir

#: Made-up texts that a reader could take for something else.
TEXTS = ["NULL", "", " ", "a,b", 'say "hi"', '"', "\\", 'back\\"slash', "two\nlines", "\n", "\r\n", "a\r\n\r\nb", "x" * 300, "é\tñ", '",\n"', None]


@pytest.fixture
def block_bytes(spark):
    """Sets how many bytes of a file one task reads."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, size) for name in names]
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size", ["100", "128m"])
def test_texts_survive_whatever_they_hold(spark, block_bytes, size):
    draw = random.Random(8)
    rows = [(f"B{i}", *draw.choices(TEXTS, k=3)) for i in range(60)]
    path = f"{new_output_dir(spark, 'csv-test')}/branch"
    csv_export.write_csv(spark.createDataFrame(rows, BRANCH).coalesce(2), BRANCH, path)
    block_bytes(size)
    got = csv_files.load_csv(spark, path, "branch")
    assert got.schema == BRANCH and Counter(map(tuple, got.collect())) == Counter(rows)


def test_records_equal_those_of_another_reader(spark, block_bytes):
    text = 'a,b\n"1","x\ny"\n\n"2","\n\n\n"\r\n"3","p ""q""\n,"\n4,5'
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "file.csv")
    with open(path, "w", newline="") as file:
        file.write(text)
    want = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    for size in (1, 3, 10):
        block_bytes(str(size))
        got = [next(csv.reader(io.StringIO(r.text, newline=""))) for r in read_records(spark, path).collect()]
        assert sorted(got) == sorted(want)


def test_records_of_one_line_stay_where_they_are_read(spark):
    rows = spark.createDataFrame([(f"B{i}", None, 'say "hi", all', "1") for i in range(9)], BRANCH)
    path = f"{new_output_dir(spark, 'csv-test')}/branch"
    csv_export.write_csv(rows, BRANCH, path)
    got = csv_files.load_csv(spark, path, "branch")
    assert "hashpartitioning" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.exceptAll(rows).isEmpty() and got.count() == 9


def test_original_sample_layout(spark):
    # A few made-up lines in the layout of returns before they had a quality.
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "returns.csv")

    def write(*lines: str) -> None:
        with open(path, "w", newline="") as file:
            file.write("\r\n".join(['"return_id","issued_id","return_book_name","return_date","return_book_isbn"', *lines]) + "\r\n")

    write('"RS1","IS1",NULL,"2024-02-29","NULL"', '"RS1","IS1",NULL,"2024-02-29","NULL"')
    rows = csv_files.load_csv(spark, path, "return_status").collect()
    assert [(r.return_book_name, str(r.return_date), r.return_book_isbn, r.book_quality) for r in rows] == [(None, "2024-02-29", "NULL", None)] * 2
    for bad in ('"RS1","IS1",NULL,"2023-02-29",NULL', '"RS1","IS1",NULL,"",NULL', '"RS1","IS1"', '"RS1" ,"IS1",NULL,NULL,NULL', '"RS1","IS1",NULL,NULL,"open'):
        write(bad)
        with pytest.raises(Exception, match="doesn't fit the layout|never ends"):
            csv_files.load_csv(spark, path, "return_status").collect()
    write('"RS1","IS1",NULL,"2023-02-29",NULL', '"RS2",NULL,NULL,NULL,NULL')
    rows, rejects = csv_files.load_csv_with_rejects(spark, path, "return_status")
    assert [r.return_id for r in rows.collect()] == ["RS2"] and [r.record[:5] for r in rejects.collect()] == ['"RS1"']
    with pytest.raises(ValueError, match="fits no layout"):
        csv_files.load_csv(spark, path, "books")


def test_every_table_loads_as_written(spark, sf0001, odd):
    for folder in (sf0001, odd):
        for name, table in load_library(spark, folder).as_dict().items():
            path = f"{new_output_dir(spark, 'csv-test')}/{name}"
            table = table.select(CSV_LAYOUTS[name].fieldNames())
            csv_export.write_csv(table, CSV_LAYOUTS[name], path)
            got = csv_files.load_stored_columns(spark, path, name)
            assert got.dtypes == table.dtypes
            assert got.exceptAll(table).isEmpty() and table.exceptAll(got).isEmpty()
