"""Helpers for streaming query triggers, sinks, watermarks and lifecycle management."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskfeeds.functions.csv_text import to_csv_line
from riskfeeds.functions.times import to_instant

EVENT_TIME = "event_time"

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Schedule:
    """Checkpoint, trigger and watermark settings for a streaming query.

    ``checkpoint`` is the shared directory for offsets and state. ``every`` is the trigger interval; with ``None``,
    the query processes all available data and stops. ``max_files`` limits the files per micro-batch.
    ``max_disorder`` is the watermark delay: how far out of landing order lines may arrive before being quarantined.
    """

    checkpoint: str
    every: str | None = "3 seconds"
    max_files: int | None = None
    max_disorder: str = "1 hour"

    def part(self, name: str) -> "Schedule":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


class RestartableQuery:
    """A streaming query that can restart from its checkpoint without interrupting callers awaiting termination."""

    def __init__(self, start: Callable[[], StreamingQuery]):
        self._start = start
        self._lock = Lock()
        self._query = start()

    def restart(self) -> None:
        """Restart the query if it is still active."""
        with self._lock:
            if self._query.isActive:
                self._query.stop()
                self._query = self._start()

    def stop(self) -> None:
        """Stop the query permanently."""
        with self._lock:
            self._query.stop()

    def awaitTermination(self, timeout: float | None = None) -> bool:
        """Return whether the query terminated permanently within ``timeout`` seconds. Raise its error if it failed."""
        while True:
            awaited_query = self._query
            if awaited_query.awaitTermination(timeout) is False:
                return False
            with self._lock:
                if awaited_query is self._query:
                    return True

    def __getattr__(self, name: str):
        return getattr(self._query, name)


Query = StreamingQuery | RestartableQuery


def with_event_time_watermark(df: DataFrame, schedule: Schedule) -> DataFrame:
    """Add the landing time as the watermarked column ``event_time``."""
    return df.withColumn(EVENT_TIME, to_instant("landed_at")).withWatermark(
        EVENT_TIME, schedule.max_disorder
    )


def append_text(df: DataFrame, path: str, schedule: Schedule) -> StreamingQuery:
    """Append each row of a stream to a text sink as one CSV record, exactly once."""
    return schedule.start(
        df.select(to_csv_line(df.columns))
        .writeStream.format("text")
        .option("path", path)
    )


def append_table(df: DataFrame, path: str, schedule: Schedule) -> StreamingQuery:
    """Append the rows of a stream to a Parquet sink, exactly once."""
    return schedule.start(df.writeStream.format("parquet").option("path", path))


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    schedule: Schedule,
    output_mode: str = "append",
    cached: bool = True,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch. A batch may be redelivered after a failure.

    With ``cached``, each batch is fully computed and persisted first. ``write_batch`` can then read it repeatedly,
    or skip it if already committed; a stateful query saves its state only when the batch is computed. A stateless
    query that reads each batch once does not need caching.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().count()
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return schedule.start(
        df.writeStream.outputMode(output_mode).foreachBatch(
            write_cached_batch if cached else write_batch
        )
    )


def await_all(queries: Sequence[Query]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
