"""The export attempt log: per-request status, retries, stalls and durations.

Rows sharing an ``attempt_id`` are copies; each attempt counts once and its
status is compared lower-cased. A request's latest attempt has the highest
``attempt_no``, then the latest ``started_at``, then the highest
``attempt_id``. All summaries are grouped aggregations over ``request_id``
(``max`` over a struct picks the latest attempt), so late and repeated log rows
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.operators.first_rows import first_in_order

STATUS_COLUMNS = [
    "request_id", "n_attempts", "last_attempt_id", "last_attempt_no", "last_status",
    "last_started_at", "last_ended_at", "ever_ok",
]

RETRYABLE = ("write_error", "locked")


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id with the status lower-cased.

    Log rows sharing an attempt_id are copies, so ``distinct`` (a hash
    aggregation on all columns, partially aggregated map-side) leaves one each.
    """
    return attempts.distinct().withColumn("status", F.lower("status"))


def status_table(attempts: DataFrame) -> DataFrame:
    """Per request: attempt count, latest attempt and whether any attempt was ok."""
    a = distinct_attempts(attempts)
    counts = a.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max((F.col("status") == "ok").cast("int")).alias("_ok"),
    )
    last = first_in_order(a, ["request_id"], ["attempt_no", "started_at", "attempt_id", "ended_at", "status"],
                          out="last", largest=True)
    agg = counts.join(last, "request_id")
    return agg.select(
        "request_id", "n_attempts",
        F.col("last.attempt_id").alias("last_attempt_id"),
        F.col("last.attempt_no").alias("last_attempt_no"),
        F.col("last.status").alias("last_status"),
        F.col("last.started_at").alias("last_started_at"),
        F.col("last.ended_at").alias("last_ended_at"),
        F.coalesce(F.col("_ok") == 1, F.lit(False)).alias("ever_ok"),
    )


def retry_candidates(attempts: DataFrame) -> DataFrame:
    """Requests whose latest attempt failed in a way a rerun can fix and that never succeeded."""
    st = status_table(attempts)
    retry = F.col("last_status").isNull() | F.col("last_status").isin(*RETRYABLE)
    return st.where(retry & ~F.col("ever_ok")).select(
        "request_id", "last_attempt_no", "last_status", "n_attempts")


def stalled_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with no end time, and whether a later attempt of the request replaced them."""
    a = distinct_attempts(attempts)
    top = a.groupBy("request_id").agg(F.max("attempt_no").alias("_max_no"))
    stalled = a.where(F.col("ended_at").isNull())
    return stalled.join(top, "request_id").select(
        "attempt_id", "request_id", "attempt_no", "worker", "started_at",
        (F.col("_max_no") > F.col("attempt_no")).alias("superseded"))


def worker_attempt_durations(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per worker: finished attempts, exact mean and approximate p50 and p95 seconds.

    ``percentile_approx`` keeps a bounded sketch per worker and merges sketches
    across tasks, so a busy worker never needs its durations in one place.
    """
    a = distinct_attempts(attempts).where(F.col("ended_at").isNotNull())
    secs = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1_000_000.0)
    d = a.select("worker", secs.alias("s"))
    return d.groupBy("worker").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.avg("s").alias("mean_seconds"),
        F.percentile_approx("s", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("s", 0.95, accuracy).alias("p95_seconds"),
    )


def revision_reexports(live: DataFrame, attempts: DataFrame) -> DataFrame:
    """Requests whose live version was submitted after their last ok export started."""
    a = distinct_attempts(attempts).where(F.col("status") == "ok")
    last_ok = a.groupBy("request_id").agg(F.max("started_at").alias("last_ok_started_at"))
    return live.select("request_id", F.col("submitted_at").alias("live_submitted_at")).join(
        last_ok, "request_id").where(F.col("live_submitted_at") > F.col("last_ok_started_at"))
