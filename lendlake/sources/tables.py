"""Schemas of the library tables and loading them as DataFrames.

Keys are text.  Money is ``decimal(10,2)``; dates are calendar dates and the
desk-request times are UTC instants.  The six library tables keep the column
order of the source layout, which the CSV import and export rely on.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

#: Longest valid key, in characters (the keys were ``VARCHAR(50)``).
MAX_KEY_LENGTH = 50


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


BOOKS = _schema(
    ("isbn", T.StringType()),
    ("book_title", T.StringType()),
    ("category", T.StringType()),
    ("rental_price", MONEY),
    ("status", T.StringType()),
    ("author", T.StringType()),
    ("publisher", T.StringType()),
)
BRANCH = _schema(
    ("branch_id", T.StringType()),
    ("manager_id", T.StringType()),
    ("branch_address", T.StringType()),
    ("contact_no", T.StringType()),
)
EMPLOYEES = _schema(
    ("emp_id", T.StringType()),
    ("emp_name", T.StringType()),
    ("position", T.StringType()),
    ("salary", MONEY),
    ("branch_id", T.StringType()),
)
MEMBERS = _schema(
    ("member_id", T.StringType()),
    ("member_name", T.StringType()),
    ("member_address", T.StringType()),
    ("reg_date", T.DateType()),
)
ISSUED_STATUS = _schema(
    ("issued_id", T.StringType()),
    ("issued_member_id", T.StringType()),
    ("issued_book_name", T.StringType()),
    ("issued_date", T.DateType()),
    ("issued_book_isbn", T.StringType()),
    ("issued_emp_id", T.StringType()),
)
#: Returns as first laid out, before ``book_quality`` was added.
RETURN_STATUS_ORIGINAL = _schema(
    ("return_id", T.StringType()),
    ("issued_id", T.StringType()),
    ("return_book_name", T.StringType()),
    ("return_date", T.DateType()),
    ("return_book_isbn", T.StringType()),
)
RETURN_STATUS = T.StructType(
    RETURN_STATUS_ORIGINAL.fields + [T.StructField("book_quality", T.StringType(), True)]
)
DESK_REQUESTS = _schema(
    ("seq", T.LongType()),
    ("op", T.StringType()),
    ("issued_id", T.StringType()),
    ("issued_member_id", T.StringType()),
    ("issued_book_isbn", T.StringType()),
    ("issued_emp_id", T.StringType()),
    ("return_id", T.StringType()),
    ("book_quality", T.StringType()),
    ("requested_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
)
IMPORT_LINES = _schema(
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
)

#: The six library tables, in load order (parents first).
LIBRARY_SCHEMAS: dict[str, T.StructType] = {
    "books": BOOKS,
    "branch": BRANCH,
    "employees": EMPLOYEES,
    "members": MEMBERS,
    "issued_status": ISSUED_STATUS,
    "return_status": RETURN_STATUS,
}

#: Every table a job may read, with its declared schema.
DECLARED_SCHEMAS: dict[str, T.StructType] = {
    **LIBRARY_SCHEMAS,
    "desk_requests": DESK_REQUESTS,
    "import_lines": IMPORT_LINES,
}

#: Layout of each CSV upload: the header of the source system's export.  The
#: returns layout is the original five-column one.
CSV_LAYOUTS: dict[str, T.StructType] = {
    **LIBRARY_SCHEMAS,
    "return_status": RETURN_STATUS_ORIGINAL,
}

#: Primary key (first column) of each library table.
PRIMARY_KEYS: dict[str, str] = {name: s.fields[0].name for name, s in LIBRARY_SCHEMAS.items()}


@dataclass(frozen=True)
class ForeignKey:
    """A child column that must name an existing parent key (or be null)."""

    name: str
    child: str
    child_col: str
    parent: str
    parent_col: str


#: The five foreign keys of the library schema.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fk_members", "issued_status", "issued_member_id", "members", "member_id"),
    ForeignKey("fk_books", "issued_status", "issued_book_isbn", "books", "isbn"),
    ForeignKey("fk_employees", "issued_status", "issued_emp_id", "employees", "emp_id"),
    ForeignKey("fk_branch", "employees", "branch_id", "branch", "branch_id"),
    ForeignKey("fk_issued_status", "return_status", "issued_id", "issued_status", "issued_id"),
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table as it is."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Library:
    """The six library tables as raw DataFrames, plus the cleaning views the
    reports share.

    Raw tables may hold exact repeated rows.  ``loans`` and ``catalog`` give
    each distinct row once.  Repeated loan rows are copies, so loans are
    de-duplicated on ``issued_id``: Catalyst then prunes every column a
    report does not use before the shuffle (a ``distinct`` over whole rows
    would shuffle all six columns), and the result is hash-partitioned by the
    key the joins with returns use.
    """

    books: DataFrame
    branch: DataFrame
    employees: DataFrame
    members: DataFrame
    issued_status: DataFrame
    return_status: DataFrame

    @property
    def loans(self) -> DataFrame:
        return self.issued_status.dropDuplicates(["issued_id"])

    def loans_where(self, cond) -> DataFrame:
        """Distinct loans matching ``cond``, filtered *before* de-duplication.

        Copies of a loan are identical, so the result equals filtering
        ``loans``; written this way the predicate reaches the Parquet scan.
        """
        return self.issued_status.where(cond).dropDuplicates(["issued_id"])

    @property
    def catalog(self) -> DataFrame:
        return self.books.distinct()

    @property
    def returns(self) -> DataFrame:
        return self.return_status

    def replace(self, **tables: DataFrame) -> "Library":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Library(**current)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_library(spark: SparkSession, tables_dir: str) -> Library:
    """Load the six library tables from ``<tables_dir>/<name>.parquet``."""
    return Library(**{name: read_table(spark, tables_dir, name) for name in LIBRARY_SCHEMAS})


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail unless ``actual`` has the declared column names, order and types
    (nullability is not compared: Parquet files mark every column nullable)."""
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise ValueError(f"table {name!r} does not match its declared schema: {got} != {want}")


def scan_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Rows, columns and a checksum of every declared table, after checking
    each stored schema against the declared one (a mismatch fails the job, it
    is never cast away).  The checksum covers every value, so a table that
    can't be read in full fails too; it does not depend on the rows' order."""
    from functools import reduce

    from pyspark.sql import functions as F

    frames = []
    for name in names or list(DECLARED_SCHEMAS):
        df = read_table(spark, tables_dir, name)
        check_schema(df.schema, DECLARED_SCHEMAS[name], name)
        totals = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("checksum"))
        frames.append(totals.select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"), "checksum"))
    return reduce(DataFrame.unionByName, frames)


def profile_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """For every column its type, rows, nulls and distinct non-null values, compared exactly.

    Equal values are counted before columns are, so a value that fills most
    rows is folded where it is read.  Empty tables have a row for each column too.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    names, values = [], []
    for name, table in tables.items():
        numbered = [F.struct(F.lit(i).alias("number"), F.col(c).cast("string").alias("value")) for i, c in enumerate(table.columns, len(names))]
        names += [(i, name, column, kind) for i, (column, kind) in enumerate(table.dtypes, len(names))]
        values.append(table.select(F.explode(F.array(*numbered)).alias("cell")).select("cell.*"))
    each = reduce(DataFrame.unionByName, values).groupBy("number", "value").agg(F.count(F.lit(1)).alias("n"))
    found = each.groupBy("number").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"))
    columns = spark.createDataFrame(names, "number int, table_name string, column_name string, column_type string")
    counts = [F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in ("rows", "nulls", "distinct_values")]
    return columns.join(found, "number", "left").select("table_name", "column_name", "column_type", *counts)


def _scan_sql(names: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, COUNT(*) AS rows, CAST({len(DECLARED_SCHEMAS[n].fields)} AS INT) AS columns "
        f"FROM {n}"
        for n in names
    )


#: Row and column counts of every declared table.
SCAN_TABLES_SQL = _scan_sql(list(DECLARED_SCHEMAS))
#: Records written per library table by the CSV export.
EXPORT_LIBRARY_CSV_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS records FROM {n}" for n in LIBRARY_SCHEMAS
)
