"""Reading CSV files in the source system's layout as typed tables.

Every value is double-quoted with inner quotes doubled, and may hold commas,
backslashes and line breaks.  A bare ``NULL`` is null, while a quoted one is text, which
Spark's own CSV reader can't tell apart.  Records may end in CR LF or LF.

Types come from the layout, never from the values: phone numbers keep their
``+``.  Each file begins with a header, which must name the layout's columns.
Large files are read in blocks side by side (see ``csv_records``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.session import stage
from lendlake.sources.csv_lines import split_fields, split_tokens, values_fit
from lendlake.sources.csv_records import read_blocks, read_records
from lendlake.sources.tables import CSV_LAYOUTS, LIBRARY_SCHEMAS


def stored_layout(blocks: DataFrame, table: str) -> T.StructType:
    """The layout that the files' headers name: the table's own, or the original one with fewer columns."""
    fields, _ = split_fields(F.col("head"), split_tokens(F.col("head")))
    headers = blocks.where("head <> ''").groupBy(fields.alias("header")).agg(F.min("file").alias("file")).limit(2).collect()
    for layout in (LIBRARY_SCHEMAS[table], CSV_LAYOUTS[table]):
        if headers and all(h.header == layout.fieldNames() for h in headers):
            return layout
    found = "; ".join(f"{h.file}: {h.header}" for h in headers) or "no file with a header"
    raise ValueError(f"the header fits no layout of {table}: {found}")


def _fit(layout: T.StructType) -> Column:
    whole = F.col("well_formed") & (F.size("fields") == len(layout.fields))
    return F.coalesce(F.when(whole, values_fit(layout, F.col("fields"))), F.lit(False))


def _parsed(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, T.StructType]:
    blocks = read_blocks(spark, path)
    layout = stored_layout(blocks, table)
    fields, well_formed = split_fields(F.col("text"), F.col("tokens"))
    records = read_records(spark, path, blocks).where("not first").withColumn("tokens", split_tokens(F.col("text")))
    return records.select("file", "text", fields.alias("fields"), well_formed.alias("well_formed")), layout


def load_stored_columns(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed rows with the columns that the files have; fails on a record that doesn't fit them."""
    parsed, layout = _parsed(spark, path, table)
    broken = F.raise_error(F.concat(F.lit(f"a record doesn't fit the layout of {table}: "), F.substring("text", 1, 200), F.lit(" in "), "file"))
    checked = parsed.select(F.when(_fit(layout), F.col("fields")).otherwise(broken.cast("array<string>")).alias("fields"))
    return checked.select(*[F.col("fields")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(layout.fields)])


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed rows of a library table's CSV files; fails on a record that doesn't fit.

    Columns that the original layout lacks are null.
    """
    rows = load_stored_columns(spark, path, table)
    return rows.select(*[
        F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LIBRARY_SCHEMAS[table].fields])


def load_csv_with_rejects(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: typed rows, and the text of records that don't fit
    the layout (wrong field count, bad date or number)."""
    parsed, layout = _parsed(spark, path, table)
    checked = stage(parsed.withColumn("fits", _fit(layout)), "csv_read")
    columns = [F.col("fields")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(layout.fields)]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LIBRARY_SCHEMAS[table].fields[len(columns):]]
    return checked.where("fits").select(*columns, *missing), checked.where("not fits").select(F.col("text").alias("record"))
