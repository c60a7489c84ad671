"""Writing library tables as CSV files in the source system's layout.

Layout: a header line of double-quoted column names; every non-null value
double-quoted with inner quotes doubled; null as the bare word ``NULL``;
dates ``YYYY-MM-DD``; money with two decimals; lines ending in CR LF.

Each record is formatted on the JVM into one text column.  Every part file
begins with the header line.  Spark's text writer adds nothing of its own, so values may hold
any character, line breaks included (its CSV writer would quote such
records once more).  The table is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quoted(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def _text(col: str, dtype: T.DataType) -> Column:
    c = F.col(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.DecimalType):
        return c.cast(T.DecimalType(38, 2)).cast("string")
    return c.cast("string")


def header_line(columns: list[str]) -> str:
    return ",".join(f'"{c}"' for c in columns)


def format_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """One column ``record`` with each row's text."""
    fields = [
        F.when(F.col(f.name).isNull(), F.lit("NULL")).otherwise(_quoted(_text(f.name, f.dataType)))
        for f in schema.fields
    ]
    return df.select(F.concat_ws(",", *fields).alias("record"))


def write_csv(df: DataFrame, schema: T.StructType, path: str) -> None:
    """Write ``df`` (with the columns of ``schema``) as CSV files under the new folder ``path``.

    The text writer calls its files ``.txt``, so they are renamed once all are written.
    """
    header = header_line(schema.fieldNames())

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"record": [header]})
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, names=["record"])

    format_records(df, schema).mapInArrow(with_header, "record string").write.mode("errorifexists").option("lineSep", "\r\n").text(path)
    written = df.sparkSession._jvm.org.apache.hadoop.fs.Path(f"{path}/part-*.txt")
    files = written.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf())
    for status in files.globStatus(written) or []:
        old = status.getPath()
        if not files.rename(old, old.getParent().suffix("/" + old.getName().removesuffix(".txt") + ".csv")):
            raise OSError(f"can't rename {old}")
