"""Base class for streaming jobs, providing checkpointing, run modes and progress logging."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10


class StreamJob(ABC):
    """A streaming job that writes to tables with exactly-once semantics.

    Spark replays a micro-batch after a failure. The file sink skips batches it has already committed, as
    do tables written with the micro-batch ID; other writes are idempotent. The checkpoint is kept in
    the store because the stored batch IDs are only valid with that checkpoint.
    """

    def __init__(self, spark: SparkSession, store: str, name: str):
        self.spark = spark
        self.path = f"{store}/{name}"
        self.checkpoint = f"{store}/checkpoints/{name}"

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform ``stream`` and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def start(
        self, stream: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval, it processes the available input and stops."""
        trigger = (
            {"processingTime": f"{trigger_seconds} seconds"}
            if trigger_seconds
            else {"availableNow": True}
        )
        return (
            self.writer(stream)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, trigger_seconds: int | None = None) -> None:
        """Start the query and block until it terminates, reporting progress for each micro-batch."""
        query = self.start(stream, trigger_seconds)
        last_reported_id = -1
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_reported_id:
                    self.report(progress)
                    last_reported_id = progress.batchId

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the stored result."""
        self.run(stream)
        return self.result()

    def report(self, progress: StreamingQueryProgress) -> None:
        """Log a completed micro-batch."""
        log.info(
            "%s: batch %d took %d ms",
            self.path,
            progress.batchId,
            progress.batchDuration,
        )
