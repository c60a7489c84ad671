"""Key and reference integrity, as data-quality jobs.

Parquet tables cannot enforce primary or foreign keys, so each constraint of
the library schema becomes a job that *finds* the offending values:

* bounded keys - key and foreign-key columns are text of at most 50
  characters; primary keys are never null;
* primary keys - the first column of each table is unique and not null;
* foreign keys - a non-null child value names an existing parent key (a null
  child value is never a violation, even against an empty parent);
* orphan returns - found, and deleted, with the same foreign-key rule.

Scale: every check filters or pre-aggregates before it shuffles.  A foreign
key check first counts child rows per distinct child value (a partial
aggregate, so the kiosk's tenth of all loans is one row early on) and only
then anti-joins the distinct values against the parent keys.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import too_long
from lendlake.session import stage
from lendlake.sources.tables import (
    FOREIGN_KEYS,
    LIBRARY_SCHEMAS,
    MAX_KEY_LENGTH,
    PRIMARY_KEYS,
    RETURN_STATUS,
    ForeignKey,
    Library,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Bounded key columns
# ---------------------------------------------------------------------------


def conform_column(
    df: DataFrame, column: str, *, max_len: int = MAX_KEY_LENGTH, nullable: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Retype ``column`` to text and split off the values that break the bound.

    Returns ``(rows, violations)``: ``rows`` is ``df`` with the column cast to
    string (values are never truncated); ``violations`` has one row per
    offending value: ``value``, ``reason`` (``null`` or ``too_long``), ``rows``.
    """
    typed = df.withColumn(column, F.col(column).cast("string"))
    value = F.col(column)
    reason = F.when(value.isNull(), F.lit(None if nullable else "null")).when(
        too_long(value, max_len), F.lit("too_long")
    )
    violations = (
        typed.select(value.alias("value"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("value", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return typed, violations


def conform_key_columns(lib: Library, max_len: int = MAX_KEY_LENGTH) -> DataFrame:
    """Violations of the bounded-text rule on the eleven key columns.

    Columns: table_name, column_name, value, reason (``null`` or ``too_long``), rows.
    """
    checks: list[tuple[str, str, bool]] = [(t, k, False) for t, k in PRIMARY_KEYS.items()]
    checks += [(fk.child, fk.child_col, True) for fk in FOREIGN_KEYS]
    tables = lib.as_dict()
    frames = []
    for table, column, nullable in checks:
        _, bad = conform_column(tables[table], column, max_len=max_len, nullable=nullable)
        frames.append(
            bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                       "value", "reason", "rows")
        )
    return _union(frames)


def _conform_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS value, "
            f"CASE WHEN {key} IS NULL THEN 'null' ELSE 'too_long' END AS reason, COUNT(*) AS rows "
            f"FROM {table} WHERE {key} IS NULL OR length({key}) > 50 GROUP BY {key}"
        )
    for fk in FOREIGN_KEYS:
        c = fk.child_col
        parts.append(
            f"SELECT '{fk.child}', '{c}', {c}, 'too_long', COUNT(*) "
            f"FROM {fk.child} WHERE length({c}) > 50 GROUP BY {c}"
        )
    return "\nUNION ALL\n".join(parts)


#: Bounded-key violations written as one grouped query per column.
CONFORM_KEY_COLUMNS_SQL = _conform_sql()


# ---------------------------------------------------------------------------
# Primary keys
# ---------------------------------------------------------------------------


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Null and repeated values of ``key``: key, row_count, reason."""
    return (
        df.groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key").isNull() | (F.col("row_count") > 1))
        .withColumn(
            "reason", F.when(F.col("key").isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key"))
        )
    )


def check_primary_keys(lib: Library) -> DataFrame:
    """Null and repeated primary keys of the six tables (repeated rows count)."""
    tables = lib.as_dict()
    return _union([
        check_primary_key(tables[t], k).select(F.lit(t).alias("table_name"), "key", "row_count", "reason")
        for t, k in PRIMARY_KEYS.items()
    ])


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key, COUNT(*) AS row_count, "
    f"CASE WHEN {k} IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)


# ---------------------------------------------------------------------------
# Foreign keys and orphans
# ---------------------------------------------------------------------------


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child values naming no parent key: key, row_count (child rows)."""
    per_value = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("key"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_col).alias("key")).where(F.col("key").isNotNull())
    return per_value.join(parents, "key", "left_anti")


def check_foreign_keys(lib: Library) -> DataFrame:
    """Violations of the five foreign keys: constraint_name, key, row_count."""
    tables = lib.as_dict()
    return _union([
        check_foreign_key(tables[fk.child], fk.child_col, tables[fk.parent], fk.parent_col).select(
            F.lit(fk.name).alias("constraint_name"), "key", "row_count"
        )
        for fk in FOREIGN_KEYS
    ])


def _fk_sql(fk: ForeignKey) -> str:
    return (
        f"SELECT '{fk.name}' AS constraint_name, c.{fk.child_col} AS key, COUNT(*) AS row_count "
        f"FROM {fk.child} c WHERE c.{fk.child_col} IS NOT NULL AND c.{fk.child_col} NOT IN "
        f"(SELECT {fk.parent_col} FROM {fk.parent} WHERE {fk.parent_col} IS NOT NULL) "
        f"GROUP BY c.{fk.child_col}"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(fk) for fk in FOREIGN_KEYS)


def _loan_ids(lib: Library) -> DataFrame:
    return lib.issued_status.select("issued_id").where(F.col("issued_id").isNotNull())


def find_orphans(child: DataFrame, child_col: str, parent_keys: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null ``child_col`` names no parent key."""
    keys = parent_keys.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    return child.where(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti").select(*child.columns)


def delete_orphans(child: DataFrame, child_col: str, parent_keys: DataFrame, parent_col: str) -> DataFrame:
    """Child rows that :func:`find_orphans` does not list (null keys survive).

    One left join against the distinct parent keys decides every row, so the
    result and the orphans partition the child table exactly.
    """
    keys = (
        parent_keys.select(F.col(parent_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        .withColumn("_has_parent", F.lit(True))
    )
    return (
        child.join(keys, F.col(child_col) == F.col("_key"), "left")
        .where(F.col(child_col).isNull() | F.col("_has_parent"))
        .select(*child.columns)
    )


def find_orphan_returns(lib: Library) -> DataFrame:
    """Returns whose non-null loan id names no loan."""
    return find_orphans(lib.return_status, "issued_id", _loan_ids(lib), "issued_id").select(
        *RETURN_STATUS.fieldNames()
    )


FIND_ORPHAN_RETURNS_SQL = """
SELECT * FROM return_status
WHERE issued_id IS NOT NULL AND issued_id NOT IN (SELECT issued_id FROM issued_status)
"""


def delete_orphan_returns(lib: Library) -> DataFrame:
    """Every return except the orphans (a null loan id is kept)."""
    return delete_orphans(lib.return_status, "issued_id", _loan_ids(lib), "issued_id").select(
        *RETURN_STATUS.fieldNames()
    )


DELETE_ORPHAN_RETURNS_SQL = """
SELECT * FROM return_status
WHERE issued_id IS NULL OR issued_id IN (SELECT issued_id FROM issued_status)
"""


# ---------------------------------------------------------------------------
# Repeated rows
# ---------------------------------------------------------------------------


def collapse_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once with its number of copies (nulls equal nulls)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_repeated_rows(lib: Library) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Distinct rows of books and loans with their copy counts.

    Returns ``(report, cleaned)``: the report has table_name, key_value, copies;
    ``cleaned`` maps each table to its de-duplicated rows.
    """
    frames, cleaned = [], {}
    for name in ("books", "issued_status"):
        df = getattr(lib, name)
        counted = collapse_repeats(df)
        cleaned[name] = counted.drop("copies")
        frames.append(counted.select(
            F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("key_value"), "copies"
        ))
    return _union(frames), cleaned


DEDUPE_REPEATED_ROWS_SQL = """
SELECT 'books' AS table_name, isbn AS key_value, COUNT(*) AS copies
FROM books GROUP BY isbn, book_title, category, rental_price, status, author, publisher
UNION ALL
SELECT 'issued_status', issued_id, COUNT(*)
FROM issued_status GROUP BY issued_id, issued_member_id, issued_book_name, issued_date,
  issued_book_isbn, issued_emp_id
"""


# ---------------------------------------------------------------------------
# Load and constrain
# ---------------------------------------------------------------------------


def constrain_library(lib: Library, max_len: int = MAX_KEY_LENGTH) -> tuple[DataFrame, Library, dict[str, DataFrame]]:
    """Check the six raw tables and derive their cleaned versions.

    Findings (table_name, column_name, check, key_value, row_count):

    * ``repeated_row``: a row stored more than once; row_count = copies;
    * ``null_key``: a null primary key; row_count = distinct rows;
    * ``long_key``: a key or foreign-key value over ``max_len`` characters;
      row_count = distinct rows;
    * ``duplicate_key``: a key on two or more distinct rows; row_count = distinct rows;
    * the constraint name: a non-null child value naming no parent key;
      row_count = distinct child rows.  Parents are the raw keys, so orphan
      returns are found before any other cleaning.

    Cleaned tables: repeated rows collapsed; rows with a null, over-long or
    duplicated key, or an over-long reference, kept back; returns whose
    non-null loan id names no loan deleted; rows with a null foreign key kept.
    The rows kept back are returned by table, each with its first reason.
    """
    raw = lib.as_dict()
    # One pass per table counts the copies of every distinct row; the staged
    # result feeds every later check and the cleaned table.
    counted = {name: stage(collapse_repeats(df), f"distinct_{name}") for name, df in raw.items()}
    distinct = {name: c.drop("copies") for name, c in counted.items()}
    findings: list[DataFrame] = []
    repeated: dict[str, DataFrame] = {}

    for name in raw:
        key = PRIMARY_KEYS[name]
        findings.append(
            counted[name].where(F.col("copies") > 1).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                F.lit("repeated_row").alias("check"), F.col(key).alias("key_value"),
                F.col("copies").alias("row_count"),
            )
        )
        # Keys at fault are few. Stored, they are small enough to be sent to the rows, which then need no shuffle.
        per_key = stage(
            distinct[name].groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | too_long("key_value", max_len) | (F.col("row_count") > 1)),
            f"faulty_keys_{name}",
        )
        repeated[name] = per_key.where("key_value is not null and row_count > 1").select(
            F.col("key_value").alias(key), F.col("row_count").alias("_n"))
        checks = F.array(
            F.when(F.col("key_value").isNull(), F.lit("null_key")),
            F.when(too_long("key_value", max_len), F.lit("long_key")),
            F.when(F.col("row_count") > 1, F.lit("duplicate_key")),
        )
        findings.append(
            per_key.select(
                F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                F.explode(checks).alias("check"), "key_value", "row_count",
            ).where(F.col("check").isNotNull())
        )

    for fk in FOREIGN_KEYS:
        child = distinct[fk.child]
        long_values = (
            child.where(too_long(fk.child_col, max_len))
            .groupBy(F.col(fk.child_col).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        findings.append(long_values.select(
            F.lit(fk.child).alias("table_name"), F.lit(fk.child_col).alias("column_name"),
            F.lit("long_key").alias("check"), "key_value", "row_count",
        ))
        orphans = check_foreign_key(child, fk.child_col, distinct[fk.parent], fk.parent_col)
        findings.append(orphans.select(
            F.lit(fk.child).alias("table_name"), F.lit(fk.child_col).alias("column_name"),
            F.lit(fk.name).alias("check"), F.col("key").alias("key_value"), "row_count",
        ))

    cleaned: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    for name, df in distinct.items():
        key, columns = PRIMARY_KEYS[name], LIBRARY_SCHEMAS[name].fieldNames()
        long_reference = reduce(or_, (F.coalesce(too_long(fk.child_col, max_len), F.lit(False)) for fk in FOREIGN_KEYS if fk.child == name), F.lit(False))
        reason = (
            F.when(F.col(key).isNull(), "null_key").when(too_long(key, max_len) | long_reference, "long_key")
            .when(F.col("_n").isNotNull(), "duplicate_key")
        )
        judged = df.join(repeated[name], key, "left").select(*columns, reason.alias("reason"))
        quarantined[name] = judged.where("reason is not null")
        cleaned[name] = judged.where("reason is null").select(*columns)
    cleaned["return_status"] = delete_orphans(
        cleaned["return_status"], "issued_id", distinct["issued_status"], "issued_id"
    )
    return _union(findings), Library(**cleaned), quarantined


def _constrain_sql() -> str:
    parts = []
    for t, schema in LIBRARY_SCHEMAS.items():
        k, cols = PRIMARY_KEYS[t], ", ".join(schema.fieldNames())
        parts.append(
            f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'repeated_row' AS \"check\", {k} AS key_value, "
            f"COUNT(*) AS row_count FROM {t} GROUP BY {cols} HAVING COUNT(*) > 1"
        )
        per_key = f"(SELECT {k} AS v, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k})"
        parts.append(f"SELECT '{t}', '{k}', 'null_key', v, n FROM {per_key} WHERE v IS NULL")
        parts.append(f"SELECT '{t}', '{k}', 'long_key', v, n FROM {per_key} WHERE length(v) > 50")
        parts.append(f"SELECT '{t}', '{k}', 'duplicate_key', v, n FROM {per_key} WHERE n > 1")
    for fk in FOREIGN_KEYS:
        c = fk.child_col
        child = f"(SELECT DISTINCT * FROM {fk.child})"
        parts.append(
            f"SELECT '{fk.child}', '{c}', 'long_key', {c}, COUNT(*) FROM {child} WHERE length({c}) > 50 GROUP BY {c}"
        )
        parts.append(
            f"SELECT '{fk.child}', '{c}', '{fk.name}', {c}, COUNT(*) FROM {child} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {fk.parent_col} FROM {fk.parent} "
            f"WHERE {fk.parent_col} IS NOT NULL) GROUP BY {c}"
        )
    return "\nUNION ALL\n".join(parts)


#: Findings of the load-and-constrain job, one grouped query per check.
LIBRARY_LOAD_AND_CONSTRAIN_SQL = _constrain_sql()
