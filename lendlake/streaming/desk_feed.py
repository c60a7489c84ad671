"""Structured Streaming jobs over the desk-request feed.

The feed is a folder that the desks' uploader fills with Parquet files of
requests (``seq``, op, ids, ``requested_at``, ``received_at``).  Requests may
arrive late and may be delivered twice.

Three jobs:

* :func:`hourly_request_counts` - requests per UTC hour of request time and
  operation.  Event-time watermark of three days: a request arriving up to
  three days late still lands in its own hour; redeliveries are dropped
  within the watermark.  Updated counts are written per micro-batch (keyed
  by batch id, so a replayed batch overwrites its own output); the current
  table is the latest count per (hour, op).
* :func:`top_requested_books` - the most requested books, kept as a
  Misra-Gries summary of ``capacity`` counters that is merged with each
  micro-batch's exact per-book counts.  Memory is bounded by ``capacity``
  whatever the number of books; every estimate is low by at most
  ``requests / (capacity + 1)``.
* :func:`apply_desk_feed` - applies requests as they arrive (arrival order:
  ``received_at``, then ``seq``) with the bulk request rules, each micro-batch
  against the state left by the earlier ones.  State is append-only deltas
  keyed by batch id (new loans, new returns, status changes, request
  outcomes) next to the base tables, so a batch replayed after a failure
  overwrites exactly its own deltas: nothing is skipped or applied twice.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import utc_hour_start
from lendlake.functions.grouping import likely_matches
from lendlake.functions.text import normal_op
from lendlake.operators.requests import dedupe_requests
from lendlake.plans import circulation
from lendlake.session import stage
from lendlake.sources.tables import BOOKS, DESK_REQUESTS, ISSUED_STATUS, RETURN_STATUS, Library

HOUR = "1 hour"
LATENESS = "3 days"


def desk_request_stream(
    spark: SparkSession, folder: str, *, glob: str = "desk_requests*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame over the request files of ``folder``."""
    reader = spark.readStream.schema(DESK_REQUESTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Streaming DataFrame over a stored table: one Parquet file or a folder of part files."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    reader = spark.readStream.schema(schema)
    if files.getFileStatus(location).isDirectory():  # raises if there is no such path
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch_id={batch_id}"


def _read_deltas(
    spark: SparkSession, root: str, name: str, schema: str, before: int | None = None, after: int | None = None
) -> DataFrame:
    """All batches of a delta table, optionally only those after / before a
    batch (the batch id is a partition column, so the bounds prune folders)."""
    try:
        df = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    if after is not None:
        df = df.where(F.col("batch_id") > F.lit(after))
    return df


# ---------------------------------------------------------------------------
# Hourly counts
# ---------------------------------------------------------------------------

_HOURLY = "window_start timestamp, window_end timestamp, op string, requests bigint"


def hourly_request_counts(stream: DataFrame, root: str) -> DataFrame:
    """Run the hourly count over ``stream`` until it is drained; return the table."""
    counts = (
        stream.withWatermark("requested_at", LATENESS)
        .dropDuplicatesWithinWatermark(["seq"])
        .groupBy(F.window("requested_at", HOUR), normal_op("op").alias("op"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "op", "requests"
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, "updates", batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoint")
    return current_hourly_counts(stream.sparkSession, root)


def current_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Latest count of every (hour, op) over all written updates."""
    updates = _read_deltas(spark, root, "updates", _HOURLY)
    return updates.groupBy("window_start", "window_end", "op").agg(
        F.max_by("requests", "batch_id").alias("requests")
    )


def hourly_counts_batch(requests: DataFrame) -> DataFrame:
    """The same counts over a static table of requests (for checks)."""
    return (
        dedupe_requests(requests)
        .groupBy(utc_hour_start("requested_at").alias("window_start"), normal_op("op").alias("op"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "op",
                "requests")
    )


# ---------------------------------------------------------------------------
# Heavy hitters
# ---------------------------------------------------------------------------

_SUMMARY = "isbn string, count bigint, total bigint"


def _merge_summary(previous: DataFrame, batch_counts: DataFrame, capacity: int) -> DataFrame:
    """Misra-Gries merge: add counters, subtract the (capacity+1)-th largest,
    keep the positive ones.  ``total`` carries the number of counted requests.

    Only two scalars (the running total and the cut) come back to the driver.
    """
    prior_total = previous.agg(F.coalesce(F.max("total"), F.lit(0))).first()[0]
    batch_total = batch_counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    merged = stage(
        previous.select("isbn", "count").unionByName(batch_counts.select("isbn", "count"))
        .groupBy("isbn").agg(F.sum("count").alias("count")),
        "summary",
    )
    top = merged.orderBy(F.desc("count"), F.asc("isbn")).limit(capacity + 1)
    n, smallest = top.agg(F.count(F.lit(1)), F.min("count")).first()
    cut = smallest if n > capacity else 0
    return (
        merged.select("isbn", (F.col("count") - F.lit(cut)).cast("bigint").alias("count"))
        .where(F.col("count") > 0)
        .withColumn("total", F.lit(int(prior_total) + int(batch_total)).cast("bigint"))
    )


def top_requested_books(stream: DataFrame, root: str, *, k: int = 20, error: float = 0.001) -> DataFrame:
    """Run the heavy-hitter summary over ``stream``; return the top ``k``."""
    capacity = math.ceil(1 / error)
    spark = stream.sparkSession
    issues = (
        stream.withWatermark("received_at", LATENESS)
        .dropDuplicatesWithinWatermark(["seq"])
        .where((normal_op("op") == F.lit("issue")) & F.col("issued_book_isbn").isNotNull())
        .select(F.col("issued_book_isbn").alias("isbn"))
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        previous = _read_deltas(spark, root, "summary", _SUMMARY, before=batch_id)
        latest = previous.select(F.max("batch_id").alias("b"))
        previous = previous.join(latest, F.col("batch_id") == F.col("b"), "left_semi").drop("batch_id")
        counts = batch.groupBy("isbn").agg(F.count(F.lit(1)).alias("count"))
        summary = _merge_summary(previous, counts, capacity)
        summary.write.mode("overwrite").parquet(_batch_path(root, "summary", batch_id))

    _run(issues.writeStream.foreachBatch(fold), f"{root}/_checkpoint")
    summary = _read_deltas(spark, root, "summary", _SUMMARY)
    latest = summary.select(F.max("batch_id").alias("b"))
    final = summary.join(latest, F.col("batch_id") == F.col("b"), "left_semi")
    order = [F.desc("count"), F.asc("isbn")]
    top = final.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "isbn", F.col("count").alias("requests")
    )


# ---------------------------------------------------------------------------
# Applying the feed
# ---------------------------------------------------------------------------

_OUTCOMES = (
    "seq bigint, op string, issued_id string, return_id string, isbn string, outcome string, "
    "message string, received_at timestamp"
)
_STATUS = "isbn string, new_status string"


#: Batches between two compactions of the feed state.
COMPACT_EVERY = 20


def _latest_snapshot(spark: SparkSession, root: str, before: int) -> int | None:
    """Batch id of the newest complete snapshot taken before ``before``."""
    index = _read_deltas(spark, root, "snapshot_index", "complete boolean", before)
    return index.agg(F.max("batch_id")).first()[0]


#: What a batch adds, by name: new rows of the tables, and the last status of each book that changed.
_DELTAS = {"new_loans": _ddl(ISSUED_STATUS), "new_returns": _ddl(RETURN_STATUS), "new_status": _STATUS, "outcomes": _OUTCOMES}


def _added(spark: SparkSession, root: str, before: int) -> dict[str, DataFrame]:
    """All that the batches before ``before`` have added to the base tables.

    The newest snapshot holds what was added up to its own batch, merged; only the
    deltas written after it are read one by one.  Of outcomes it keeps ids alone.
    """
    snap = _latest_snapshot(spark, root, before)
    found = {name: _read_deltas(spark, root, name, schema, before, snap) for name, schema in _DELTAS.items()}
    done = found.pop("outcomes").select("seq", "op", "issued_id", "return_id", "batch_id")
    found["requests"] = done
    if snap is not None:
        for name, df in found.items():
            found[name] = spark.read.schema(df.schema).parquet(f"{root}/snapshot/batch_id={snap}/{name}").unionByName(df)
    found["new_status"] = found["new_status"].groupBy("isbn").agg(
        F.max_by("new_status", "batch_id").alias("new_status"), F.max("batch_id").alias("batch_id"))
    return found


def _state(base: Library, root: str, before: int) -> tuple[Library, DataFrame, DataFrame, DataFrame]:
    """Library state after the batches before ``before``: tables, seen seqs,
    and issue / return ids already carried.

    The base tables are only read, never written again: what the feed added
    lies beside them.
    """
    added = _added(base.books.sparkSession, root, before)
    books = base.books.join(added["new_status"].drop("batch_id"), "isbn", "left").withColumn(
        "status", F.coalesce("new_status", "status")
    ).select(*BOOKS.fieldNames())
    lib = base.replace(
        issued_status=base.issued_status.unionByName(added["new_loans"].drop("batch_id")),
        return_status=base.return_status.unionByName(added["new_returns"].drop("batch_id")),
        books=books,
    )
    done = added["requests"]
    issue_ids = done.where((F.col("op") == F.lit("issue")) & F.col("issued_id").isNotNull()).select("issued_id")
    return_ids = done.where((F.col("op") == F.lit("return")) & F.col("return_id").isNotNull()).select("return_id")
    return lib, done.select("seq"), issue_ids, return_ids


def _compact(spark: SparkSession, root: str, batch_id: int) -> None:
    """Merge all additions up to ``batch_id`` into a snapshot; the index row is
    written last, so a half-written snapshot is never used."""
    for name, df in _added(spark, root, batch_id + 1).items():
        df.write.mode("overwrite").parquet(f"{root}/snapshot/batch_id={batch_id}/{name}")
    spark.createDataFrame([(True,)], "complete boolean").write.mode("overwrite").parquet(
        _batch_path(root, "snapshot_index", batch_id)
    )


def apply_feed_batch(base: Library, batch: DataFrame, batch_id: int, root: str) -> None:
    """Apply one micro-batch of requests and write its deltas under ``root``."""
    lib, seen, issue_ids, return_ids = _state(base, root, batch_id)
    fresh = dedupe_requests(batch).join(likely_matches(seen, "seq", batch), "seq", "left_anti")
    # Arrival order inside the batch: a global sort, then ids that increase
    # with it (partition index in the high bits); staged once so every use
    # below sees the same numbering.
    ordered = stage(
        fresh.orderBy("received_at", "seq").withColumn("ord", F.monotonically_increasing_id()), "feed_batch"
    )
    by_order = ordered.withColumn("request_seq", F.col("seq")).withColumn("seq", F.col("ord"))
    applied = circulation.apply_requests(
        lib, by_order.select(*DESK_REQUESTS.fieldNames()), deduplicate=False,
        prior_issue_ids=likely_matches(issue_ids, "issued_id", ordered),
        prior_return_ids=likely_matches(return_ids, "return_id", ordered),
    )
    keys = ordered.select(F.col("ord").alias("seq"), F.col("seq").alias("request_seq"), "return_id")
    outcomes = applied.outcomes.join(keys, "seq").select(
        F.col("request_seq").alias("seq"), "op", "issued_id", "return_id", "isbn", "outcome", "message", "received_at"
    )
    added = {
        "outcomes": outcomes, "new_loans": applied.new_loans, "new_returns": applied.new_returns, "new_status": applied.new_status}
    for name, df in added.items():
        df.write.mode("overwrite").parquet(_batch_path(root, name, batch_id))


def apply_desk_feed(
    base: Library, stream: DataFrame, root: str, *, compact_every: int = COMPACT_EVERY
) -> DataFrame:
    """Apply every request of ``stream`` as it arrives; return all outcomes.

    ``root`` (a shared folder) keeps the stream's checkpoint and the state
    deltas; re-running with the same ``root`` resumes where the last run
    stopped.  Every ``compact_every`` batches the state is compacted into a
    snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(base, batch, batch_id, root)
        if (batch_id + 1) % compact_every == 0:
            _compact(base.books.sparkSession, root, batch_id)

    _run(stream.writeStream.foreachBatch(write), f"{root}/_checkpoint")
    return feed_outcomes(base.books.sparkSession, root)


def feed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _read_deltas(spark, root, "outcomes", _OUTCOMES).select(
        "seq", "op", "issued_id", "isbn", "outcome", "message", "received_at"
    )


def feed_state(base: Library, root: str) -> Library:
    """The library tables as the applied feed left them."""
    lib, _, _, _ = _state(base, root, before=1 << 62)
    return lib




#: The hourly counts over the whole request table.
HOURLY_REQUEST_COUNTS_SQL = """
WITH r AS (SELECT * FROM desk_requests QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY received_at) = 1)
SELECT date_trunc('hour', requested_at) AS window_start,
       date_trunc('hour', requested_at) + INTERVAL 1 HOUR AS window_end,
       lower(trim(op)) AS op, COUNT(*) AS requests
FROM r GROUP BY 1, 2, 3
"""
