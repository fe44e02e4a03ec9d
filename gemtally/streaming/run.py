"""Streaming job execution: checkpoints, outputs and stop conditions.

Every job takes input streams and a ``StreamRun``. Calling it again with the same folder resumes it.
"""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from gemtally.session import session_settings
from gemtally.settings import get_core_count
from gemtally.sinks.console import print_rows
from gemtally.storage import OwnFiles, SharedPath, cached

log = logging.getLogger(__name__)

# Arrival time of the end-of-input heartbeat, in epoch microseconds (around the year 100,000).
END_OF_INPUT_US = 3 * 10**18
IS_HEARTBEAT = "_is_mark"

# Applied unless already set on the session. RocksDB keeps large state off the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.25
# Retain enough batch commit markers that a reader that has just listed them can still find them.
_RETAINED_HEARTBEATS = 16
# Starting a query temporarily changes the session config, so starts are serialized across threads.
_START_LOCK = threading.Lock()

BatchWriter = Callable[[DataFrame, int], None]
# Takes one stream per input table, followed by a StreamRun.
Job = Callable[..., None]


class Until(Enum):
    """Determines when a job stops."""

    STOPPED = "stopped"  # Process live input until interrupted or done.
    CAUGHT_UP = "caught-up"  # Process all available input; open windows remain in the checkpoint.
    END = "end"  # Process all available input and close all windows, since the input is bounded.


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location, output location and trigger settings for a streaming job.

    ``delay_s``      maximum out-of-orderness of arrival timestamps, e.g. across multiple receivers
    ``is_ordered``   whether rows are delivered in arrival order; if not, only heartbeats advance time
    ``silence_s``    idle timeout for a live input, after which the wall clock advances time
    ``interval_s``   trigger interval for a live run
    ``console_rows`` number of rows to also print per batch and output; None prints all
    ``feed``         called with the batch id before each batch to supply its input and, at the end, the heartbeat
    ``is_done``      polled a few times a second to check whether a live run should stop
    ``when_idle``    called at the same rate while no input is pending, with the idle time in seconds
    ``checkpoint``   name of the checkpoint directory within ``state``
    """

    folder: SharedPath
    until: Until = Until.END
    delay_s: float = 1
    is_ordered: bool = True
    silence_s: float = 10
    interval_s: float = 1
    console_rows: int | None = 0
    feed: Callable[[int], None] | None = None
    is_done: Callable[[], bool] | None = None
    when_idle: Callable[[float], None] | None = None
    checkpoint: str = "checkpoint"

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def state(self) -> SharedPath:
        """Directory for internal state that is needed for restarts but not by readers."""
        return self.folder / "_state"

    @property
    def finished(self) -> SharedPath:
        """Directory of commit markers: one text file per recently completed batch, containing its id."""
        return self.state / "finished"

    def append(
        self,
        output: str,
        df: DataFrame,
        batch_id: int,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append a micro-batch to an output. Idempotent: a batch retried after a crash overwrites its partition."""
        # Skip empty batches so live runs don't accumulate empty files. The first is written for its schema.
        if self.until is Until.STOPPED and batch_id > 0 and df.isEmpty():
            return
        target = (self.folder / output / f"batch_id={batch_id}").uri
        df.write.format(file_format).partitionBy(*partition_by).mode("overwrite").save(
            target
        )
        if self.console_rows != 0:
            written = self.spark.read.format(file_format).schema(df.schema).load(target)
            print_rows(written, self.console_rows, title=f"{output}, batch {batch_id}")

    def finished_batches(self) -> int:
        """Return the number of micro-batches committed to all of the job's outputs."""
        return max(
            (int(marker.name) + 1 for marker in self.finished.glob("[0-9]*")), default=0
        )

    def read(self, output: str, file_format: str = "parquet") -> DataFrame:
        """Read an output's committed batches, so outputs are consistent even after a crash between writes."""
        df = self.spark.read.format(file_format).load((self.folder / output).uri)
        return df.filter(col("batch_id") < self.finished_batches()).drop("batch_id")

    def mark(self, timestamp_us: int) -> SharedPath:
        """Write a heartbeat signaling that input before this epoch microsecond is complete, and return its path."""
        path = self.state / "marks" / f"mark-{uuid.uuid4().hex}"
        path.write_text(str(timestamp_us))
        return path

    def with_marks(self, df: DataFrame, arrival_col: str) -> DataFrame:
        """Union ``df`` with the run's heartbeats, flagged by ``IS_HEARTBEAT``, so time advances without new data."""
        lines = self.spark.readStream.text((self.state / "marks" / "mark-*").uri)
        heartbeats = lines.select(
            timestamp_micros(col("value").cast("long")).alias(arrival_col),
            lit(True).alias(IS_HEARTBEAT),
        )
        # Spark polls sources in plan order. Heartbeats go first so none is read ahead of a row written before it.
        combined = heartbeats.unionByName(
            df.withColumn(IS_HEARTBEAT, lit(False)), allowMissingColumns=True
        )
        return combined.select(*df.columns, IS_HEARTBEAT)

    def execute(
        self, stream: DataFrame, write_batch: BatchWriter, cache: bool = False
    ) -> None:
        """Call ``write_batch`` on each micro-batch of ``stream``, stopping according to ``until``.

        Set ``cache`` if ``write_batch`` uses its batch more than once.
        """
        owned_files = OwnFiles()

        def write_and_commit(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if cache else nullcontext():
                write_batch(batch_df, batch_id)
            if not (self.finished / batch_id).exists():
                owned_files.write_text(self.finished / batch_id, str(batch_id))
            owned_files.retire(self.finished / (batch_id - _RETAINED_HEARTBEATS))
            log.info("batch %d is in %s", batch_id, self.folder.uri)
            if self.feed:
                self.feed(batch_id + 1)

        if self.feed:
            self.feed(self.finished_batches())
        query = self._start(stream, write_and_commit)
        try:
            if self.until is Until.STOPPED:
                self._follow(query)
            elif self.until is Until.CAUGHT_UP:
                query.awaitTermination()
            else:
                self._finish(query)
        finally:
            query.stop()

    def write(self, stream: DataFrame, output: str) -> None:
        """Run a job that writes ``stream`` to a single output."""
        is_live = self.until is Until.STOPPED
        self.execute(
            stream,
            lambda batch_df, batch_id: self.append(output, batch_df, batch_id),
            cache=is_live,
        )

    def _start(self, stream: DataFrame, write_batch: BatchWriter) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(write_batch)
        if self.until is Until.STOPPED:
            writer = writer.trigger(processingTime=f"{self.interval_s} seconds")
        elif self.until is Until.CAUGHT_UP:
            writer = writer.trigger(availableNow=True)
        defaults = {
            **_STATE_DEFAULTS,
            "spark.sql.shuffle.partitions": get_core_count(self.spark),
        }
        with _START_LOCK:
            settings = {
                key: value
                for key, value in defaults.items()
                if self.spark.conf.get(key, None) is None
            }
            with session_settings(
                self.spark,
                settings | {"spark.sql.streaming.noDataMicroBatches.enabled": "true"},
            ):
                return writer.option(
                    "checkpointLocation", (self.state / self.checkpoint).uri
                ).start()

    def _finish(self, query: StreamingQuery) -> None:
        query.processAllAvailable()
        if not self.feed:
            self.mark(END_OF_INPUT_US)
            query.processAllAvailable()

    def _follow(self, query: StreamingQuery) -> None:
        last_active_at = time.monotonic()
        while not query.awaitTermination(_POLL_SECONDS) and not (
            self.is_done and self.is_done()
        ):
            if self.when_idle and _is_idle(query):
                self.when_idle(time.monotonic() - last_active_at)
            else:
                last_active_at = time.monotonic()


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query found no new data when it last polled its sources."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
