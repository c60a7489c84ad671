"""Parsing uploaded CSV lines of the six library layouts.

Uploads arrive as one row per line (``source_file``, ``line_no``, ``line``).
The file name tells the layout (``<layout>_NNNNNN.csv``); line 1 is the
header.  A record is comma-separated; a double-quoted field may hold commas
and doubled quotes; an unquoted ``NULL`` is a null value.  One trailing
carriage return is ignored.

Parsing runs on the JVM with Spark SQL expressions - one forward pass that
takes the fields, and ``transform`` to unquote them - so it is code-
generated and needs no Python per row.  Every line gets an outcome; a
rejected line carries the first reason that applies:

``empty``, ``malformed`` (bad quoting), ``field_count``, ``bad_key`` (null,
empty or over-50-character first field), ``bad_date`` (not ``YYYY-MM-DD`` or
not a real day), ``bad_money`` (not ``[-]digits[.d[d]]`` or not fitting
``decimal(10,2)``), ``unknown_layout``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources.tables import CSV_LAYOUTS, MAX_KEY_LENGTH

#: One field after its comma: quoted (inner quotes doubled) or bare without
#: quotes.  Possessive repeats neither recurse nor go back, so a field may have
#: any length.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _layout_of(source_file: Column) -> Column:
    """File name before its last underscore."""
    return F.regexp_extract(source_file, r"^(.*)_[^_]*$", 1)


def _unquote(token: Column) -> Column:
    inner = token.substr(F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token == F.lit("NULL"), F.lit(None).cast("string"))
        .when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def _date_ok(value: Column) -> Column:
    return value.isNull() | (value.rlike(DATE_PATTERN) & value.try_cast("date").isNotNull())


def _money_ok(value: Column) -> Column:
    return value.isNull() | (value.rlike(MONEY_PATTERN) & value.try_cast("decimal(10,2)").isNotNull())


def _typed_checks(schema: T.StructType, fields: Column) -> tuple[Column, Column]:
    """(dates valid, money valid) for one layout's field array."""
    dates, money = F.lit(True), F.lit(True)
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, T.DateType):
            dates = dates & _date_ok(fields[i])
        elif isinstance(f.dataType, T.DecimalType):
            money = money & _money_ok(fields[i])
    return dates, money


def values_fit(schema: T.StructType, fields: Column) -> Column:
    """Whether all dates and amounts of a record are valid."""
    dates, money = _typed_checks(schema, fields)
    return dates & money


def split_tokens(text: Column) -> Column:
    """A record's values as they are written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))


def split_fields(text: Column, tokens: Column) -> tuple[Column, Column]:
    """A record's unquoted values (null for a bare NULL), and whether it is well formed.

    ``tokens`` should be a column that holds ``split_tokens(text)``, so that the record is split once.
    """
    # A record is well formed if its fields and their commas are all there is.
    covered = F.length(F.array_join(tokens, ",")) + F.when(F.size(tokens) > 0, 0).otherwise(-1)
    return F.transform(tokens, _unquote), covered == F.length(text)


def parse_lines(lines: DataFrame, layouts: dict[str, T.StructType] = CSV_LAYOUTS) -> DataFrame:
    """Parse uploaded lines against ``layouts`` (layout name -> schema).

    Returns one row per distinct (source_file, line_no) with: layout,
    outcome (``header``, ``loaded``, ``rejected``), reason (rejected lines),
    line (as uploaded) and fields (the unquoted values, null for NULL).
    """
    counts = F.create_map(*[x for name, s in layouts.items() for x in (F.lit(name), F.lit(len(s.fields)))])
    text = F.regexp_replace("line", r"\r\z", "")
    parsed = (
        lines.select("source_file", "line_no", "line").distinct()
        .withColumn("layout", _layout_of(F.col("source_file")))
        .withColumn("_text", text)
        .withColumn("_tokens", split_tokens(F.col("_text")))
        .withColumn("fields", F.transform("_tokens", _unquote))
    )
    # The line is well formed if its fields and their commas are all there is.
    covered = F.length(F.array_join("_tokens", ",")) + F.when(F.size("_tokens") > 0, 0).otherwise(-1)
    well_formed = covered == F.length("_text")
    key = F.col("fields")[0]
    dates_ok, money_ok = F.lit(True), F.lit(True)
    for name, schema in layouts.items():
        d, m = _typed_checks(schema, F.col("fields"))
        dates_ok = F.when(F.col("layout") == F.lit(name), d).otherwise(dates_ok)
        money_ok = F.when(F.col("layout") == F.lit(name), m).otherwise(money_ok)
    reason = (
        F.when(F.col("line_no") == 1, F.lit(None))
        .when(counts[F.col("layout")].isNull(), F.lit("unknown_layout"))
        .when(F.length("_text") == 0, F.lit("empty"))
        .when(~well_formed, F.lit("malformed"))
        .when(F.size("_tokens") != counts[F.col("layout")], F.lit("field_count"))
        .when(key.isNull() | (key == F.lit("")) | (F.char_length(key) > MAX_KEY_LENGTH), F.lit("bad_key"))
        .when(~dates_ok, F.lit("bad_date"))
        .when(~money_ok, F.lit("bad_money"))
    )
    outcome = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("reason").isNull(), F.lit("loaded"))
        .otherwise(F.lit("rejected"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("outcome", outcome)
        .select("source_file", "line_no", "layout", "outcome", "reason", "line", "fields")
    )


def typed_rows(
    parsed: DataFrame, layout: str, *, with_origin: bool = False, schema: T.StructType | None = None
) -> DataFrame:
    """Loaded lines of one layout as typed rows of that layout's schema."""
    schema = schema or CSV_LAYOUTS[layout]
    cols = [F.col("fields")[i].cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    origin = [F.col("source_file"), F.col("line_no")] if with_origin else []
    return parsed.where((F.col("layout") == F.lit(layout)) & (F.col("outcome") == F.lit("loaded"))).select(
        *origin, *cols
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason."""
    return parsed.where(F.col("outcome") == F.lit("rejected")).select(
        "source_file", "line_no", "layout", "reason", "line"
    )
