"""Members registered more than once, merged into one registration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import normal_text
from lendlake.sources.tables import ISSUED_STATUS, Library


def retired_members(lib: Library) -> DataFrame:
    """``member_id`` and ``surviving_id`` of every registration that another one replaces.

    Registrations are one person's if name and address, compared without
    regard to case and white space, and the registration date are equal; a
    missing date equals a missing date, while a missing name or address matches
    nothing.  The greatest id, the newest card, survives.
    """
    keyed = lib.members.where("member_name is not null and member_address is not null").select(
        "member_id", normal_text("member_name").alias("name"), normal_text("member_address").alias("address"),
        F.coalesce(F.col("reg_date").cast("string"), F.lit("")).alias("since"))
    person = ["name", "address", "since"]
    groups = keyed.groupBy(*person).agg(F.max("member_id").alias("surviving_id"), F.min("member_id").alias("least"))
    several = groups.where("least <> surviving_id").drop("least")
    return keyed.join(several, person).where("member_id <> surviving_id").select("member_id", "surviving_id").distinct()


def merge_members(lib: Library, retired: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(report, members, loans)``: loans moved for each retired id, and both tables after the merge.

    ``retired`` maps each retired id to its survivor.  Loans keep all else,
    repeated rows included; the report counts distinct loans.
    """
    per_member = lib.loans.groupBy(F.col("issued_member_id").alias("member_id")).agg(F.count(F.lit(1)).alias("n"))
    report = retired.join(per_member, "member_id", "left").select(
        "member_id", "surviving_id", F.coalesce("n", F.lit(0).cast("long")).alias("loans_moved"))
    members = lib.members.join(retired, "member_id", "left_anti").select(lib.members.columns)
    moved = lib.issued_status.join(retired.withColumnRenamed("member_id", "issued_member_id"), "issued_member_id", "left")
    loans = moved.withColumn("issued_member_id", F.coalesce("surviving_id", "issued_member_id")).select(ISSUED_STATUS.fieldNames())
    return report, members, loans


#: Retired ids with their survivor and the number of distinct loans that move.
MERGE_DUPLICATE_MEMBERS_SQL = r"""
WITH k AS (
  SELECT member_id, reg_date, lower(trim(regexp_replace(member_name, '\s+', ' ', 'g'))) AS name,
         lower(trim(regexp_replace(member_address, '\s+', ' ', 'g'))) AS address
  FROM members WHERE member_name IS NOT NULL AND member_address IS NOT NULL
), g AS (SELECT member_id, MAX(member_id) OVER (PARTITION BY name, address, reg_date) AS surviving_id FROM k)
SELECT member_id, surviving_id,
       (SELECT COUNT(DISTINCT issued_id) FROM issued_status WHERE issued_member_id = g.member_id) AS loans_moved
FROM g WHERE member_id <> surviving_id
"""
