"""Structured Streaming ingestion of statement files as they arrive.

Arriving statement files (rows of ``file_path, household_id, body,
received_at``, written as Parquet into a drop folder) are read by a file
stream. Each micro-batch goes through the same load as a batch of files: its
records are merged into the stored landing rows, latest extract first, under the
batch's name, so that a batch replayed after a restart changes nothing and
reading the landing rows needs no further work. The result equals the batch job
whatever the batch boundaries and however late an older extract arrives. No
watermark is set: files may arrive months late. The file source's checkpoint
records which files were taken, so each file is processed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.ingest import load_statements, open_landing
from ledgerlens.sources.qif import STATEMENT_FILE_SCHEMA


def load_batch(landing_dir: str, stream: str):
    """A function that loads one micro-batch of the named stream."""
    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_path", "household_id", "body")
        load_statements(open_landing(batch.sparkSession, landing_dir), files, f"{stream}#{batch_id}")
    return load


def start_statement_stream(spark: SparkSession, source_dir: str, landing_dir: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir``; with ``available_now`` it
    processes everything present and stops (a scheduled incremental run)."""
    stream = (spark.readStream.schema(STATEMENT_FILE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = stream.writeStream.foreachBatch(load_batch(landing_dir, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
