"""Export requests: live versions, validation, quarantine and request checks.

A request id can arrive several times: exact repeats, and revisions with a
later ``submitted_at``. The live version is the row with the latest
``submitted_at``, then the latest ``received_at`` (then the other columns, so
exact repeats and ties resolve the same way every time). It is the largest row
of that order per request (``first_in_order``): a hash aggregation of the
latest ``submitted_at`` and a struct maximum over the rows that share it, so
the result does not depend on file order or on how late rows arrive.

A live request is valid when it is a pack, or a single request whose
``report_code`` equals a catalog code exactly (case-sensitive, no trimming).
Invalid single requests go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.operators.first_rows import first_in_order

REQUEST_COLUMNS = [
    "request_id", "kind", "report_code", "run_date", "run_date2", "product_category",
    "requested_by", "submitted_at", "received_at",
]


def live_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: its latest version (exact repeats count once)."""
    others = [c for c in REQUEST_COLUMNS if c not in ("request_id", "submitted_at", "received_at")]
    latest = first_in_order(requests, ["request_id"], ["submitted_at", "received_at", *others], out="v",
                            largest=True)
    return latest.select("request_id", *[F.col("v")[c].alias(c) for c in REQUEST_COLUMNS if c != "request_id"])


def catalog_codes(catalog: DataFrame) -> DataFrame:
    """The catalog is a fixed list of report definitions, small by nature, so it is broadcast."""
    return F.broadcast(catalog)


def with_validity(live: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live requests with the catalog row of single requests and ``reason`` (null when valid)."""
    cat = catalog_codes(catalog.select(
        F.col("report_code").alias("_code"), "report_name", "source_table", "retired_on"))
    joined = live.join(cat, (live["kind"] == "single") & (live["report_code"] == cat["_code"]), "left")
    reason = (
        F.when(F.col("kind") == "pack", F.lit(None))
        .when(F.col("report_code").isNull(), F.lit("missing_report"))
        .when(F.col("_code").isNull(), F.lit("unknown_report"))
    )
    return joined.withColumn("reason", reason).drop("_code")


def valid_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live valid requests with the catalog's report name (null for packs)."""
    v = with_validity(live_requests(requests), catalog)
    return v.where(F.col("reason").isNull()).drop("reason")


def quarantined_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live single requests that cannot be exported, with the reason."""
    v = with_validity(live_requests(requests), catalog)
    return v.where(F.col("reason").isNotNull()).select("request_id", "report_code", "reason", "submitted_at")


CLEAN_COLUMNS = [
    "request_id", "kind", "report_code", "report_name", "run_date", "run_date2",
    "product_category", "requested_by", "submitted_at",
]


def clean_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    return valid_requests(requests, catalog).select(*CLEAN_COLUMNS)


def ingest_export_requests(requests: DataFrame, catalog: DataFrame, clean_path: str,
                           quarantine_path: str) -> DataFrame:
    """Write the clean requests table and the quarantine table; return the clean table.

    Both are written with ``overwrite``, so a rerun replaces rather than appends.
    The returned DataFrame reads the written table back.
    """
    spark = requests.sparkSession
    clean_requests(requests, catalog).write.mode("overwrite").parquet(clean_path)
    quarantined_requests(requests, catalog).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path)


def suspect_periods(requests: DataFrame, future_days: int = 366) -> DataFrame:
    """Live requests whose period is reversed or lies far beyond submission."""
    live = live_requests(requests)
    reversed_ = F.col("run_date").isNotNull() & F.col("run_date2").isNotNull() & (F.col("run_date") > F.col("run_date2"))
    horizon = F.col("submitted_at") + F.expr(f"INTERVAL {future_days} DAYS")
    future = (F.col("run_date") > horizon) | (F.col("run_date2") > horizon)
    flag = F.when(reversed_, "reversed").when(F.coalesce(future, F.lit(False)), "future")
    return live.select("request_id", "run_date", "run_date2", "submitted_at", flag.alias("flag")).where(
        F.col("flag").isNotNull())


def retired_report_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live single requests for reports retired before the day they were submitted."""
    v = with_validity(live_requests(requests), catalog)
    return v.where(
        (F.col("kind") == "single") & F.col("reason").isNull() & F.col("retired_on").isNotNull()
        & (F.col("retired_on") < F.to_date("submitted_at"))
    ).select("request_id", "report_code", "retired_on", "submitted_at")


def request_arrival_lag(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per submitted day: rows, rows arriving over an hour late, and the largest lag."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("received_at"))
    return requests.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((lag_us > late_after_seconds * 1_000_000).cast("long")).alias("n_late"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("long").alias("max_lag_seconds"),
    )
