"""Keep the per-request export status table current from the attempt log read as a stream.

Each micro-batch of log rows is upserted into the status table with
``merge_attempts``. Progress lives in the stream's checkpoint; a batch that is
replayed after a restart is merged again, which changes nothing, so the final
table equals one merge of the whole log. No watermark is used: a row logged
days late is merged like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetwright.sinks.status_table import merge_attempts, read_status
from sheetwright.sources.tables import SCHEMAS


def start_attempt_status_stream(spark: SparkSession, log_dir: str, table_dir: str, checkpoint_path: str,
                                file_glob: str | None = None, available_now: bool = True,
                                max_files_per_trigger: int | None = None):
    """Start the stream over the Parquet files landing in ``log_dir``; returns the ``StreamingQuery``.

    ``file_glob`` limits the stream to matching file names. With
    ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and merges new log files as they land.
    """
    reader = spark.readStream.schema(SCHEMAS["export_attempts"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(log_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_attempts(batch, table_dir)

    writer = log.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_attempt_status(spark: SparkSession, log_dir: str, table_dir: str, checkpoint_path: str,
                          file_glob: str | None = None) -> DataFrame:
    """Run the stream over everything that has arrived, then return the status table."""
    q = start_attempt_status_stream(spark, log_dir, table_dir, checkpoint_path, file_glob)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"attempt status stream failed: {q.exception()}")
    return read_status(spark, table_dir)
