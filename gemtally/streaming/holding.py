"""Streaming jobs that buffer pending rows or partial aggregates between micro-batches.

Spark's built-in stateful operators send all rows of a hot key through one task, and drop rows behind the
watermark before user code can capture them. Here each micro-batch is unioned with the buffered rows and
goes through the same skew-resistant operators as a batch job. A row that arrives after its result was
written is never lost: aggregations fire again with the delta, and other jobs route it to their ``late`` output.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from gemtally.functions.times import micros, shift_time
from gemtally.operators.joins import lookup_join
from gemtally.storage import OwnFiles, cached
from gemtally.streaming.run import END_OF_INPUT_US, IS_HEARTBEAT, StreamRun
from gemtally.streaming.wall_clock import IdleClock

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch, with the previous watermark (``settled``) and the current watermark (``frontier``).

    ``has_stragglers`` is true if any row in ``arrived`` has an arrival time before ``settled``.
    """

    run: StreamRun
    batch_id: int
    arrived: DataFrame
    held: DataFrame | None
    arrival: Column
    settled: Column
    frontier: Column
    has_stragglers: bool
    _caches: ExitStack

    def with_held(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows buffered by the previous batch."""
        return df if self.held is None else df.unionByName(self.held)

    def reused(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` for the duration of this batch."""
        return self._caches.enter_context(cached(df))

    def append(self, output: str, df: DataFrame) -> None:
        self.run.append(output, df, self.batch_id)

    def fire(self, output: str, totals: DataFrame, closes_at: Column) -> DataFrame:
        """Append the ``totals`` whose ``closes_at`` is at or before the current watermark, and return the rest."""
        totals = self.reused(totals)
        self.append(output, totals.filter(closes_at <= self.frontier))
        return totals.filter(closes_at > self.frontier)

    def on_time(self, is_late: Column | None = None) -> DataFrame:
        """Append late rows (by default, those behind the previous watermark) to ``late``, and return the rest."""
        return self._set_aside(
            self.arrived, self.arrival < self.settled if is_late is None else is_late
        )

    def on_time_by_key(
        self,
        keys: Sequence[str],
        finalized_until: Column,
        retention_s: float | None = None,
        affects_others: Column | None = None,
    ) -> DataFrame:
        """Like ``on_time``, but accept a row behind the global watermark if it is after its own key's watermark.

        A key's watermark is the maximum ``finalized_until`` of its buffered rows. If ``retention_s`` is set, rows
        more than that far behind ``settled`` are always late. Within the retention period, a row for which
        ``affects_others`` is false is accepted regardless of its key's watermark.
        """
        if not self.has_stragglers or self.held is None:
            return self.on_time()
        key_hash = xxhash64(*keys).alias("_key")
        key_watermarks = self.held.groupBy(key_hash).agg(
            F.max(finalized_until).alias("_decided")
        )
        is_late = self.arrival <= col("_decided")
        if affects_others is not None:
            is_late &= affects_others
        if retention_s is not None:
            is_late |= self.arrival < shift_time(self.settled, -retention_s)
        return self._set_aside(
            lookup_join(self.arrived.select("*", key_hash), key_watermarks, ["_key"]),
            is_late,
        )

    def _set_aside(self, df: DataFrame, is_late: Column) -> DataFrame:
        if not self.has_stragglers:
            return self.arrived
        late_rows = df.filter(is_late).select(*self.arrived.columns)
        if late_count := late_rows.count():
            self.append("late", late_rows)
            log.warning(
                "batch %d had %d rows for results already written; see 'late'",
                self.batch_id,
                late_count,
            )
        return df.filter(~is_late.eqNullSafe(True)).select(*self.arrived.columns)


def run_with_buffering(
    stream: DataFrame,
    arrival_column: str,
    run: StreamRun,
    process_batch: Callable[[MicroBatch], DataFrame],
) -> None:
    """Call ``process_batch`` on each micro-batch. It appends finalized results and returns the rows to buffer.

    Buffered rows are stored by batch ID, so a batch retried after a crash starts from the same state.
    At the end of the input, the watermark advances past all rows.
    """
    owned_files, clock = OwnFiles(), IdleClock(run)
    if run.finished_batches():
        clock.heard(
            _read_previous_frontier(run, run.finished_batches()) + micros(run.delay_s)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stale_dir, previous_dir, current_dir = (
            run.state / "held" / (batch_id - offset) for offset in (2, 1, 0)
        )
        previous_watermark_us = _read_previous_frontier(run, batch_id)
        buffered_rows = (
            batch_df.sparkSession.read.parquet(previous_dir.uri)
            if batch_id and previous_watermark_us < END_OF_INPUT_US
            else None
        )
        row_time, heartbeat_time = (
            when(col(IS_HEARTBEAT) == is_heartbeat, unix_micros(arrival_column))
            for is_heartbeat in (False, True)
        )
        min_arrival_us, max_arrival_us, max_heartbeat_us = batch_df.agg(
            F.min(row_time), F.max(row_time), F.max(heartbeat_time)
        ).first()
        progress_times_us = (
            [max_heartbeat_us, max_arrival_us] if run.is_ordered else [max_heartbeat_us]
        )
        watermark_candidates = (
            time_us - micros(run.delay_s)
            for time_us in progress_times_us
            if time_us is not None
        )
        watermark_us = (
            max_heartbeat_us
            if max_heartbeat_us == END_OF_INPUT_US
            else max([previous_watermark_us, *watermark_candidates])
        )

        watermarks = (
            timestamp_micros(lit(time_us))
            for time_us in (previous_watermark_us, watermark_us)
        )
        new_rows = batch_df.filter(~col(IS_HEARTBEAT)).drop(IS_HEARTBEAT)
        has_late_rows = (
            min_arrival_us is not None and min_arrival_us < previous_watermark_us
        )
        with ExitStack() as caches:
            rows_to_buffer = process_batch(
                MicroBatch(
                    run,
                    batch_id,
                    new_rows,
                    buffered_rows,
                    col(arrival_column),
                    *watermarks,
                    has_late_rows,
                    caches,
                )
            )
            if watermark_us < END_OF_INPUT_US:
                rows_to_buffer.hint("rebalance").write.mode("overwrite").parquet(
                    current_dir.uri
                )
        if not (current_dir / "_frontier").exists():
            (current_dir / "_frontier").write_text(str(watermark_us))
            owned_files.add(current_dir)
        owned_files.retire(stale_dir)
        if max_arrival_us is not None:
            clock.heard(max_arrival_us)

    run_with_clock = replace(run, when_idle=run.when_idle or clock.tick)
    run_with_clock.execute(
        run.with_marks(stream, arrival_column), write_batch, cache=True
    )


def _read_previous_frontier(run: StreamRun, batch_id: int) -> int:
    return (
        int((run.state / "held" / (batch_id - 1) / "_frontier").read_text())
        if batch_id
        else -END_OF_INPUT_US
    )
