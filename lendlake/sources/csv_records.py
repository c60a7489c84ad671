"""CSV records of any length from files that are read in parallel.

A quoted value may hold line breaks, so a line break ends a record only if an
even number of quotes stands before it.  Spark cuts large files into blocks,
and no task sees what comes before its block.  The files are therefore read
twice.  The first time, each block tells how many quotes it has and which of its
lines would begin a record last, for an even and for an odd number of quotes
before the block.  With these, one row for each block, every block
knows where it stands.  These rows are few, so they are saved and sent to all
tasks.  The second time, each line finds its record.

Lines that are whole records, which most are, stay where they were read.
Only the lines of longer records are brought together, in a reading of their
own that files without such records don't need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.session import stage

#: ``even`` and ``odd`` are the last lines of the block so far with such a number of the block's quotes before them, or -1.
_LINES = "file string, block long, line_no long, before long, quotes long, even long, odd long, text string"
_BLOCKS = "file string, block long, quotes long, even long, odd long, breaks boolean, head string"


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's place in its block and the quotes before it there; lines come in the order of their file."""
    name, lines, quotes, last = None, 0, 0, [-1, -1]
    for batch in batches:
        files, blocks, text = (batch.column(column) for column in ("file", "block", "text"))
        own = pc.count_substring(text, '"').to_numpy().astype(np.int64)
        new = np.zeros(batch.num_rows, bool)
        new[1:] = pc.or_(*(pc.not_equal(x.slice(1), x.slice(0, max(0, len(x) - 1))) for x in (files, blocks))).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(new), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if name != (now := (files[a].as_py(), blocks[a].as_py())):
                name, lines, quotes, last = now, 0, 0, [-1, -1]
            line_no = np.arange(lines, lines + b - a)
            before = quotes + np.cumsum(own[a:b]) - own[a:b]
            begun = [np.maximum(np.maximum.accumulate(np.where(before % 2 == odd, line_no, -1)), last[odd]) for odd in (0, 1)]
            lines, quotes, last = lines + b - a, int(before[-1] + own[b - 1]), [int(x[-1]) for x in begun]
            yield pa.RecordBatch.from_arrays(
                [files.slice(a, b - a), blocks.slice(a, b - a), *map(pa.array, (line_no, before, own[a:b], *begun)), text.slice(a, b - a)],
                names=["file", "block", "line_no", "before", "quotes", "even", "odd", "text"])


def sum_up_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every run of lines of one block: the quotes up to its end, the last lines that may begin a record,
    whether a line has an odd number of quotes, and the file's first line if it is there."""
    for lines in number_lines(batches):
        end = lines.slice(lines.num_rows - 1)
        quotes = pc.add(end.column("before"), end.column("quotes"))
        breaks = bool((lines.column("quotes").to_numpy() % 2).any())
        begins = lines.column("block")[0].as_py() == 0 and lines.column("line_no")[0].as_py() == 0
        head = lines.column("text")[0].as_py() if begins else None
        yield pa.RecordBatch.from_arrays(
            [end.column("file"), end.column("block"), quotes, end.column("even"), end.column("odd"), pa.array([breaks]), pa.array([head], pa.string())],
            names=["file", "block", "quotes", "even", "odd", "breaks", "head"])


def _found(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))


def _without_break(text: Column) -> Column:
    """A line's text without the CR of its line break."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One saved row for each block of the files: where it stands, and the file's first line (``head``) if it is there.

    A file that ends inside a quoted value fails.
    """
    blocks = _found(spark, path).mapInArrow(sum_up_blocks, _BLOCKS).groupBy("file", "block").agg(
        *[F.max(x).alias(x) for x in ("quotes", "even", "odd", "breaks")], F.max(_without_break(F.col("head"))).alias("head"))
    in_order = Window.partitionBy("file").orderBy("block")
    blocks = blocks.withColumn("upto", F.sum("quotes").over(in_order)).withColumn("inside", (F.col("upto") - F.col("quotes")) % 2 == 1)
    begun = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    open_end = F.lead("block").over(in_order).isNull() & (F.col("upto") % 2 == 1)
    return stage(blocks.withColumn("open_end", open_end).withColumn("begun", F.when(begun >= 0, F.struct("block", begun.alias("line_no")))).select(
        "file", "block", "breaks", "head", F.when(F.col("open_end"), F.raise_error(F.concat(F.lit("a quoted value never ends in "), "file")).cast("boolean"))
        .otherwise(F.col("inside")).alias("inside"),
        F.last("begun", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")), "csv_blocks")


def read_records(spark: SparkSession, path: str, blocks: DataFrame | None = None) -> DataFrame:
    """``file``, ``first`` (whether it is the file's first record) and ``text`` of every record.

    ``blocks`` are those of ``path``, if they were read before.

    A record's own line break (LF or CR LF) is taken off; those inside its values
    stay as they are.  Empty lines between records are left out.
    """
    blocks = read_blocks(spark, path) if blocks is None else blocks
    places = F.broadcast(blocks.select("file", "block", "inside", "carried"))
    lines = _found(spark, path).mapInArrow(number_lines, _LINES).join(places, ["file", "block"])
    within = (F.col("before") % 2 == 1) != F.col("inside")
    begun = F.when(F.col("inside"), F.col("odd")).otherwise(F.col("even"))
    record = F.when(begun >= 0, F.struct("block", begun.alias("line_no"))).otherwise(F.col("carried"))
    lines = lines.select("file", record.alias("record"), F.struct("block", "line_no").alias("place"), "text", (within | (F.col("quotes") % 2 == 1)).alias("part"))
    records = lines.where("not part").select("file", "record", "text")
    if not blocks.where("breaks").isEmpty():
        in_lines = F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda x: x["text"])
        longer = lines.where("part").groupBy("file", "record").agg(F.array_join(in_lines, "\n").alias("text"))
        records = records.unionByName(longer)
    first = (F.col("record.block") == 0) & (F.col("record.line_no") == 0)
    return records.select("file", first.alias("first"), _without_break(F.col("text")).alias("text")).where("text <> ''")
