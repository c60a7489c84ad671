"""Skew-safe building blocks for per-group ranking and ordered scans.

A window partitioned by a business key sends every row of that key to one
task.  The library's keys are skewed (the self-service kiosk, best-selling
books, very busy members), so these helpers split a group before ranking or
scanning it and merge small per-part summaries afterwards.  Results are the
same as the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Number of parts a group is split into before its top rows are merged.
DEFAULT_SPREAD = 64
#: Places of a key filter.  They are sent as words of 64, of which there are at most 2 million (about 130 MB).
KEY_SLOTS = 1 << 27


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    split_col: str,
    rank_col: str = "rank",
    spread: int = DEFAULT_SPREAD,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Each group is first cut into ``spread`` parts by a hash of ``split_col``;
    every part keeps its own top ``k``; the final ranking runs over at most
    ``spread * k`` candidates per group.  The global top ``k`` of a group is
    always among its parts' top ``k``, so the result is exact.  ``order``
    must be a total order (end it with a unique column) for stable ranks.
    """
    part = F.pmod(F.xxhash64(F.col(split_col)), F.lit(spread))
    first = Window.partitionBy(*group_cols, "_part").orderBy(*order)
    candidates = (
        df.withColumn("_part", part)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_part")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def likely_matches(rows: DataFrame, column: str, keys: DataFrame, key: str | None = None, *, slots: int = KEY_SLOTS) -> DataFrame:
    """The ``rows`` whose ``column`` may be one of ``keys``, picked out while they are scanned.

    Keys are hashed to ``slots`` places, as in a Bloom filter with one hash.
    The places that are taken are broadcast as bits of 64-bit words; a few keys need few
    words, and there are never more than ``slots / 64``, however many keys there are.  No match is lost, few
    others pass, and only what passes is shuffled later on.  Null keys match nothing.
    """
    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(slots))

    def word(place: Column) -> Column:
        return F.shiftright(place, 6)

    def bit(place: Column) -> Column:
        return F.pmod(place, F.lit(64)).cast("int")

    key = key or column
    places = keys.where(F.col(key).isNotNull()).select(slot(key).alias("_slot"))
    taken = places.groupBy(word(F.col("_slot")).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("_slot")))).alias("_bits"))
    is_taken = (word(F.col("_own")) == F.col("_word")) & (F.getbit("_bits", bit(F.col("_own"))) == 1)
    return rows.where(F.col(column).isNotNull()).withColumn("_own", slot(column)).join(
        F.broadcast(taken), is_taken, "left_semi").drop("_own")


def with_next_in_sequence(
    df: DataFrame,
    key: str,
    bucket: str,
    tiebreak: str,
    carry: Sequence[str],
    *,
    prefix: str = "next_",
) -> DataFrame:
    """Attach, to each row, columns of the next row of the same ``key`` in
    ``(bucket, tiebreak)`` order (null on the last row).

    The scan runs per ``(key, bucket)`` - for example a book and a day - so a
    busy key is spread over many tasks.  The last row of a bucket takes the
    first row of the key's next non-empty bucket, found from a per-bucket
    summary (one row per key and bucket) that is small next to the data.
    """
    cols = [tiebreak, *[c for c in carry if c != tiebreak]]
    inner = Window.partitionBy(key, bucket).orderBy(tiebreak)
    local = df
    for c in cols:
        local = local.withColumn(f"{prefix}{c}", F.lead(c).over(inner))
    firsts = df.groupBy(key, bucket).agg(
        F.min_by(F.struct(*cols), F.col(tiebreak)).alias("_first")
    )
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    following = firsts.select(
        key,
        bucket,
        F.lead("_first").over(by_bucket).alias("_following"),
    )
    joined = local.join(following, [key, bucket], "left")
    return joined.withColumns({
        f"{prefix}{c}": F.when(
            F.col(f"{prefix}{tiebreak}").isNull(), F.col(f"_following.{c}")
        ).otherwise(F.col(f"{prefix}{c}"))
        for c in cols
    }).drop("_following")
