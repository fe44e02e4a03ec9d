"""Run a streaming job over stored tables, in micro-batches of bounded size.

Stored rows are unordered. ``drain`` reads the files as is and keeps all windows open until the end of the
input, which suits stateless jobs and jobs that keep only aggregates. ``replay`` first range-partitions the
tables into slices by arrival time and releases one slice per micro-batch, so jobs that buffer rows can
evict them incrementally. This costs a shuffle of the input.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from gemtally.settings import MIN_SLICES, get_batch_bytes
from gemtally.sources.tables import Table
from gemtally.storage import SharedPath, create_scratch_folder
from gemtally.streaming.run import END_OF_INPUT_US, Job, StreamRun, Until


def drain(
    spark: SparkSession, data_dir: str, tables: Sequence[Table], job: Job
) -> StreamRun:
    """Stream ``tables`` unordered through ``job`` into a scratch directory, and return the run."""
    run = StreamRun(create_scratch_folder(spark, "stream"))
    drain_into(run, data_dir, tables, job)
    return run


def replay(
    spark: SparkSession, data_dir: str, tables: Sequence[Table], job: Job
) -> StreamRun:
    """Stream ``tables`` in arrival order through ``job`` into a scratch directory, and return the run."""
    run = StreamRun(create_scratch_folder(spark, "replay"))
    replay_into(run, data_dir, tables, job)
    return run


def drain_into(
    run: StreamRun, data_dir: str, tables: Sequence[Table], job: Job
) -> None:
    """Stream all rows of ``tables`` unordered through ``job``. Repeat the call to resume an interrupted run."""
    for table in tables:
        table.require(run.spark, data_dir)
    streams = (
        table.dealt_out(
            table.stream(run.spark, data_dir, get_batch_bytes(run.spark)), data_dir
        )
        for table in tables
    )
    job(*streams, replace(run, until=Until.END, is_ordered=False))


def replay_into(
    run: StreamRun, data_dir: str, tables: Sequence[Table], job: Job
) -> None:
    """Stream all rows of ``tables`` in arrival order through ``job``. Repeat the call to resume an interrupted run."""
    sliced_dir = run.state / "sliced"
    released_dir = run.state / "released"
    if not is_replay(run):
        (sliced_dir / "_slices").write_text(
            " ".join(_slice_tables(data_dir, tables, sliced_dir))
        )
    streams = (
        table.dealt_out(table.stream(run.spark, released_dir.uri), data_dir)
        for table in tables
    )
    job(
        *streams,
        replace(
            run,
            until=Until.END,
            feed=_make_slice_release_callback(run, sliced_dir, released_dir),
        ),
    )


def is_replay(run: StreamRun) -> bool:
    """Return whether a replay has started in the run's directory."""
    return (run.state / "sliced" / "_slices").exists()


def _make_slice_release_callback(
    run: StreamRun, sliced_dir: SharedPath, released_dir: SharedPath
) -> Callable[[int], None]:
    slice_names, has_ended = (sliced_dir / "_slices").read_text().split(), False

    def release_slice(batch_id: int) -> None:
        nonlocal has_ended
        for partition_dir in (
            sliced_dir.glob(f"*/{slice_names[batch_id]}")
            if batch_id < len(slice_names)
            else []
        ):
            partition_dir.move_to(released_dir / partition_dir.parent.name / batch_id)
        if batch_id >= len(slice_names) - 1 and not has_ended:
            has_ended = True
            run.mark(END_OF_INPUT_US)

    return release_slice


def _slice_tables(
    data_dir: str, tables: Sequence[Table], output_dir: SharedPath
) -> list[str]:
    """Partition tables on shared arrival-time boundaries into roughly batch-sized slices; return ordered slice names."""
    spark = output_dir.spark
    for table in tables:
        table.require(spark, data_dir)
    stored_bytes = sum(table.size(spark, data_dir) for table in tables)
    num_slices = max(
        2, MIN_SLICES.get(spark), math.ceil(stored_bytes / get_batch_bytes(spark))
    )
    df_by_table = {
        table: table.read(spark, data_dir).withColumn(
            "_arrival", unix_micros(table.arrival).cast("double")
        )
        for table in tables
    }
    arrival_times = reduce(
        DataFrame.union, (df.select("_arrival") for df in df_by_table.values())
    )
    boundaries = sorted(
        set(
            arrival_times.approxQuantile(
                "_arrival",
                [i / num_slices for i in range(1, num_slices)],
                0.1 / num_slices,
            )
        )
    )
    for table, df in df_by_table.items():
        if not boundaries:
            # For empty input, write one empty slice so the job still writes its output schemas.
            df.write.mode("overwrite").parquet(f"{table.path(output_dir.uri)}/slice=0")
            continue
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol="_arrival",
            outputCol="slice",
        )
        bucketed = (
            bucketizer.transform(df)
            .withColumn("slice", col("slice").cast("int"))
            .drop("_arrival")
        )
        bucketed.hint("rebalance", "slice").write.partitionBy("slice").mode(
            "overwrite"
        ).parquet(table.path(output_dir.uri))
    return sorted(
        {partition_dir.name for partition_dir in output_dir.glob("*/slice=*")},
        key=lambda name: (len(name), name),
    )
