"""Writing tables.

Derived tables are snapshots: ``save_table`` writes Parquet with
``errorifexists`` (a second save under the same name fails, as
``CREATE TABLE AS`` does) and returns a DataFrame that reads the written
files back, so later steps start from stored data instead of re-running the
whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def save_table(
    df: DataFrame,
    root: str,
    name: str,
    *,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` below ``root`` and read it back."""
    path = table_location(root, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


def save_tables(tables: dict[str, DataFrame], root: str, *, mode: str = "errorifexists") -> dict[str, DataFrame]:
    """Write several tables below ``root``; returns the read-back DataFrames."""
    return {name: save_table(df, root, name, mode=mode) for name, df in tables.items()}


# A saved table that is replaced now and then is a folder of versions.  A new version
# counts from the moment that Spark marks it as complete, so readers see the old rows or the
# new ones and never a mixture, and a run that breaks off changes nothing.


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions below ``path``, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files or [])


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``df`` the current rows of the saved table ``name``, in one step; returns them as saved.

    ``df`` may read the version that it replaces.  Earlier versions stay as they are.
    """
    spark, path = df.sparkSession, table_location(root, name)
    version = f"{path}/version={max(_versions(spark, path), default=0) + 1}"
    df.write.mode("overwrite").parquet(version)  # what a broken run left of this version goes
    return spark.read.schema(df.schema).parquet(version)


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows that the saved table ``name`` has now."""
    path = table_location(root, name)
    versions = _versions(spark, path)
    if not versions:
        raise ValueError(f"no table was saved at {path}")
    return spark.read.parquet(f"{path}/version={versions[-1]}")


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one of two table states holds, as often as it holds them more.

    ``change`` is ``removed`` for rows of ``old`` and ``added`` for rows of
    ``new``.  Null equals null.  Both states are counted together, in one shuffle.
    """
    if old.columns != new.columns:
        raise ValueError(f"the states have other columns: {old.columns} and {new.columns}")
    signed = old.withColumn("more", F.lit(-1)).union(new.withColumn("more", F.lit(1)))
    counted = signed.groupBy(*old.columns).agg(F.sum("more").alias("more")).where("more <> 0")
    copies = F.explode(F.sequence(F.lit(1), F.abs("more")))
    return counted.select(*old.columns, F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), copies.alias("copy")).drop("copy")
