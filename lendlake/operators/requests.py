"""Desk-request log: de-duplication and delivery audits.

The desks send issue and return requests; a request is identified by its
``seq`` and may be delivered more than once (copies carry the same values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.tables import DESK_REQUESTS


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """Each ``seq`` once, the copy with the earliest ``received_at``.

    ``min_by`` is a grouped aggregate with a partial (map-side) step, so a
    batch of redelivered requests collapses before the shuffle.
    """
    cols = [c for c in DESK_REQUESTS.fieldNames() if c != "seq"]
    first = F.min_by(F.struct(*cols), F.col("received_at"))
    return requests.groupBy("seq").agg(first.alias("_r")).select("seq", "_r.*")


DEDUPE_REDELIVERED_REQUESTS_SQL = """
SELECT seq, op, issued_id, issued_member_id, issued_book_isbn, issued_emp_id, return_id, book_quality,
       requested_at, received_at
FROM desk_requests QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY received_at) = 1
"""


def late_request_audit(requests: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Requests that arrived more than ``max_delay_seconds`` after they were
    made (first arrival of each ``seq``), with the whole-second delay."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return (
        dedupe_requests(requests)
        .where(delay_micros > F.lit(max_delay_seconds * 1_000_000))
        .withColumn("delay_seconds", F.floor(delay_micros / F.lit(1_000_000)).cast("bigint"))
        .select("seq", "op", "requested_at", "received_at", "delay_seconds")
    )


LATE_REQUEST_AUDIT_SQL = """
WITH d AS (
  SELECT * FROM desk_requests QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY received_at) = 1
)
SELECT seq, op, requested_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(requested_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM d WHERE epoch_us(received_at) - epoch_us(requested_at) > CAST(3600000000 AS BIGINT)
"""
