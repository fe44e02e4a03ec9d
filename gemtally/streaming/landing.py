"""Persist received lines to the ``wire_lines`` landing table that all other jobs read."""

import math
import threading
import time
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, spark_partition_id

from gemtally.functions.times import micros
from gemtally.sources.tables import WIRE_LINES
from gemtally.storage import OwnFiles
from gemtally.streaming.run import Job, StreamRun, Until

LANDING_TABLE_DIR = f"{WIRE_LINES.name}.parquet"
# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33
_TIMESTAMP_MARGIN_S = 1


def land_lines(received: DataFrame, run: StreamRun, can_reread: bool = True) -> None:
    """Assign each received line a sequential ``line_id`` and store it unchanged, without validation.

    ``run.folder`` can be used as a data directory, even during ingestion. Set ``can_reread=False`` for a
    non-replayable source, such as a TCP connection: each call then uses a new checkpoint and continues
    the batch and line IDs from the previous call.
    """
    next_id_dir = run.state / "next-line-id"
    owned_files = OwnFiles()
    batch_offset = 0
    if not can_reread:
        batch_offset = max(
            (int(path.name) for path in next_id_dir.glob("[0-9]*")), default=0
        )
        run = replace(run, checkpoint=f"connection-{uuid.uuid4().hex}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        global_batch_id = batch_offset + batch_id
        if (next_id_dir / (global_batch_id + 1)).exists():
            # Downstream jobs may already have read this batch's files, so a retry must not write new ones.
            return
        lines, next_id = _assign_line_ids(
            batch_df,
            int((next_id_dir / global_batch_id).read_text()) if global_batch_id else 0,
        )
        run.append(LANDING_TABLE_DIR, lines, global_batch_id)
        owned_files.write_text(next_id_dir / (global_batch_id + 1), str(next_id))
        owned_files.retire(next_id_dir / (global_batch_id - 1))

    run.execute(received, write_batch, cache=True)


def land_and_run(
    received: DataFrame, run: StreamRun, job: Job, can_reread: bool = True
) -> None:
    """Write ``received`` lines to the run's ``landed`` directory, and stream them from there through ``job``.

    In a live run, the job's windows close on wall-clock time, even if no further lines arrive.
    """
    landing_run = replace(run, folder=run.folder / "landed", console_rows=0)
    lines = WIRE_LINES.stream(run.spark, landing_run.folder.uri)
    if run.until is not Until.STOPPED:
        land_lines(received, replace(landing_run, until=Until.CAUGHT_UP), can_reread)
        job(lines, run)
        return

    stop_event = threading.Event()

    def is_done() -> bool:
        return stop_event.is_set() or (run.is_done is not None and run.is_done())

    landing_run = replace(
        landing_run, is_done=stop_event.is_set, when_idle=_make_idle_callback(run)
    )
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(land_lines, received, landing_run, can_reread),
            pool.submit(job, lines, replace(run, is_done=is_done, silence_s=math.inf)),
        ]
        try:
            wait(futures, return_when=FIRST_COMPLETED)
        finally:
            stop_event.set()
    for future in futures:
        future.result()


def _make_idle_callback(run: StreamRun) -> Callable[[float], None]:
    """Return a callback that emits heartbeats while the landing query is idle, backing off as idle time grows."""
    last_heartbeat_at = 0.0

    def emit_heartbeat(idle_s: float) -> None:
        nonlocal last_heartbeat_at
        if time.time() - last_heartbeat_at >= max(run.interval_s, idle_s / 4):
            last_heartbeat_at = time.time()
            # The last empty poll was up to one interval ago; backdate in case a line was timestamped since.
            run.mark(micros(last_heartbeat_at - run.interval_s - _TIMESTAMP_MARGIN_S))

    return emit_heartbeat


def _assign_line_ids(batch_df: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive line IDs in arrival order without a shuffle; return the rows and the next unused ID."""
    partition_sizes = dict(batch_df.groupBy(spark_partition_id()).count().collect())
    row_counts = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0) + 1)
    )
    *partition_offsets, next_id = accumulate(row_counts, initial=first_id)
    line_id = (
        lit(partition_offsets)[spark_partition_id()]
        + monotonically_increasing_id() % 2**_ROW_BITS
    )
    return (
        batch_df.select(line_id.alias("line_id"), "feed_id", "ingest_ts", "payload"),
        next_id,
    )
