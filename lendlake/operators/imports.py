"""Applying parsed CSV uploads to the library tables.

Uploaded rows come from :func:`lendlake.sources.csv_lines.parse_lines`; only
``loaded`` lines take part, and "earlier" means an earlier
(source_file, line_no).  Every decision is a grouped ``min``/``max`` over
(file, line) pairs per key plus joins - no line is compared with another one
by one, and no upload is ordered as a whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.grouping import likely_matches
from lendlake.operators.mutations import add_column
from lendlake.session import stage
from lendlake.sources.csv_lines import typed_rows
from lendlake.sources.tables import (
    BOOKS, CSV_LAYOUTS, FOREIGN_KEYS, ISSUED_STATUS, MEMBERS, PRIMARY_KEYS, RETURN_STATUS, RETURN_STATUS_ORIGINAL, Library,
)

#: Parents before the tables that refer to them.
INSERT_ORDER = ("branch", "employees", "members", "books", "issued_status", "return_status")


def _origin() -> F.Column:
    return F.struct("source_file", "line_no")


def add_book_quality_column(parsed: DataFrame) -> DataFrame:
    """Loaded return lines of the original five-column layout, with
    ``book_quality`` added as a null text column."""
    return add_column(typed_rows(parsed, "return_status"), "book_quality").select(
        *RETURN_STATUS_ORIGINAL.fieldNames(), "book_quality"
    )


def insert_books(lib: Library, parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert uploaded book lines as new catalogue rows.

    A line is rejected when its ISBN is over 50 characters, already in the
    catalogue, or on an earlier uploaded line (accepted or not).  Returns
    ``(outcomes, next_books)``; outcomes have source_file, line_no, isbn, outcome.
    """
    rows = typed_rows(parsed, "books", with_origin=True)
    first = rows.groupBy("isbn").agg(F.min(_origin()).alias("_first"))
    known = lib.books.select("isbn").where(F.col("isbn").isNotNull()).distinct().withColumn("_known", F.lit(True))
    decided = (
        rows.join(first, "isbn", "left").join(known, "isbn", "left")
        .withColumn(
            "outcome",
            F.when(
                (F.char_length("isbn") > 50) | F.col("_known").isNotNull() | (_origin() != F.col("_first")),
                F.lit("rejected"),
            ).otherwise(F.lit("inserted")),
        )
    )
    outcomes = decided.select("source_file", "line_no", "isbn", "outcome")
    inserted = decided.where(F.col("outcome") == F.lit("inserted")).select(*BOOKS.fieldNames())
    return outcomes, lib.books.unionByName(inserted)


def _upsert(current: DataFrame, uploaded: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``current`` whose key was not uploaded, plus the latest uploaded
    row of every uploaded key (the greatest (source_file, line_no) wins)."""
    latest = uploaded.groupBy(key).agg(F.max_by(F.struct(*columns), _origin()).alias("_r")).select("_r.*")
    keep = current.join(latest.select(key), key, "left_anti")
    return keep.select(*columns).unionByName(latest.select(*columns))


def merge_book_imports(lib: Library, parsed: DataFrame) -> DataFrame:
    """Catalogue upserted with the uploaded book lines (distinct stored rows)."""
    return _upsert(lib.catalog, typed_rows(parsed, "books", with_origin=True), "isbn", BOOKS.fieldNames())


def merge_member_imports(lib: Library, parsed: DataFrame) -> DataFrame:
    """Members upserted with the uploaded member lines."""
    return _upsert(lib.members, typed_rows(parsed, "members", with_origin=True), "member_id", MEMBERS.fieldNames())


def append_circulation_imports(lib: Library, parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append uploaded loan and return lines, refusing keys already present.

    Returns ``(outcomes, next_loans, next_returns)``.  Outcomes have
    source_file, line_no, target, key_value, outcome (``appended`` or
    ``duplicate_key``).  References are not checked: the tables allow orphans.
    Of the stored keys only those that may be uploaded ones are shuffled.
    """
    targets = {
        "issued_status": (lib.issued_status, "issued_id", ISSUED_STATUS.fieldNames()),
        "return_status": (lib.return_status, "return_id", RETURN_STATUS.fieldNames()),
    }
    outcomes, appended = [], {}
    for target, (table, key, columns) in targets.items():
        rows = typed_rows(parsed, target, with_origin=True)
        first = rows.groupBy(key).agg(F.min(_origin()).alias("_first"))
        present = likely_matches(table, key, rows).select(key).distinct().withColumn("_present", F.lit(True))
        decided = stage(
            rows.join(first, key, "left").join(present, key, "left")
            .withColumn(
                "outcome",
                F.when(F.col("_present").isNotNull() | (_origin() != F.col("_first")), F.lit("duplicate_key"))
                .otherwise(F.lit("appended")),
            ).drop("_first", "_present"),
            f"uploaded-{target}",
        )
        outcomes.append(decided.select(
            "source_file", "line_no", F.lit(target).alias("target"), F.col(key).alias("key_value"), "outcome"
        ))
        new_rows = decided.where(F.col("outcome") == F.lit("appended"))
        for c in columns:
            if c not in new_rows.columns:
                new_rows = add_column(new_rows, c)
        appended[target] = table.select(*columns).unionByName(new_rows.select(*columns))
    return reduce(DataFrame.unionByName, outcomes), appended["issued_status"], appended["return_status"]


def _present(table: DataFrame, column: str, rows: DataFrame, wanted: str, flag: str) -> DataFrame:
    """The values of ``rows[wanted]`` that ``table[column]`` holds, each once, with a true ``flag``."""
    asked = rows.select(F.col(wanted)).distinct()
    held = table.select(F.col(column).alias(wanted)).join(asked, wanted, "left_semi")
    return held.distinct().withColumn(flag, F.lit(True))


def insert_uploads(lib: Library, parsed: DataFrame) -> tuple[DataFrame, Library]:
    """Insert uploaded rows of all layouts, refusing each that breaks a primary or foreign key.

    Rows count in the order of (source_file, line_no).  A refused row leaves
    its key free, and rows that refer to it are refused in turn.  Returns
    ``(outcomes, next_library)``; outcomes have source_file, line_no, target,
    key_value, outcome (``inserted``, ``duplicate_key``, ``unknown_reference``)
    and the broken foreign key's constraint_name.
    """
    outcomes = []
    for name in INSERT_ORDER:
        table, key = getattr(lib, name), PRIMARY_KEYS[name]
        rows = typed_rows(parsed, name, with_origin=True)
        checked = rows.join(_present(table, key, rows, key, "_stored"), key, "left")
        broken = [F.lit(None).cast("string")]
        for fk in (fk for fk in FOREIGN_KEYS if fk.child == name):
            parents = _present(getattr(lib, fk.parent), fk.parent_col, rows, fk.child_col, fk.name)
            checked = checked.join(parents, fk.child_col, "left")
            broken.append(F.when(F.col(fk.child_col).isNotNull() & F.col(fk.name).isNull(), F.lit(fk.name)))
        checked = checked.withColumn("_broken", F.coalesce(*broken))
        first = checked.where("_stored is null and _broken is null").groupBy(key).agg(F.min(_origin()).alias("_first"))
        taken = F.col("_stored").isNotNull() | F.coalesce(_origin() > F.col("_first"), F.lit(False))
        decided = stage(
            checked.join(first, key, "left").withColumn(
                "outcome",
                F.when(taken, F.lit("duplicate_key")).when(F.col("_broken").isNotNull(), F.lit("unknown_reference"))
                .otherwise(F.lit("inserted")),
            ).select("source_file", "line_no", *CSV_LAYOUTS[name].fieldNames(), "outcome", "_broken"),
            f"uploaded-{name}",
        )
        inserted = decided.where(F.col("outcome") == F.lit("inserted")).select(*CSV_LAYOUTS[name].fieldNames())
        lib = lib.replace(**{name: table.unionByName(inserted, allowMissingColumns=True)})
        outcomes.append(decided.select(
            "source_file", "line_no", F.lit(name).alias("target"), F.col(key).alias("key_value"), "outcome",
            F.when(F.col("outcome") == F.lit("unknown_reference"), F.col("_broken")).alias("constraint_name"),
        ))
    return reduce(DataFrame.unionByName, outcomes), lib
