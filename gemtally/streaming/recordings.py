"""Replay recorded card payments through the revenue aggregation, using the recorded second as event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from gemtally.functions.times import WINDOW_SECONDS
from gemtally.operators.revenue import sales_aggregates
from gemtally.plans.recordings import load_recordings, read_stored_payments
from gemtally.sources.recordings import PAYMENTS_SQL
from gemtally.sources.tables import RECORDING_LINES, Table
from gemtally.storage import create_scratch_folder
from gemtally.streaming.replay import replay_into
from gemtally.streaming.run import StreamRun
from gemtally.streaming.watermarks import clock_window, with_clock, with_window_bounds

_PAYMENTS = Table(
    "payments",
    "recording_id bigint, gem_pack_id int, price double, tick bigint, due_at timestamp",
    arrival="due_at",
)


def aggregate_recordings(
    lines: DataFrame, run: StreamRun, size_s: int = WINDOW_SECONDS
) -> None:
    """Stream the valid lines in tick order and append window totals to ``totals``.

    Decoding a line requires its recording's header, so ``load_recordings`` first stages the lines in the
    run's directory and quarantines the invalid ones.
    """
    staging_dir = run.state / "decoded"
    if not (staging_dir / "_complete").exists():
        load_recordings(lines, run.folder)
        payments = read_stored_payments(run.folder).withColumn(
            "due_at", timestamp_seconds("tick")
        )
        payments.select(*_PAYMENTS.columns).write.mode("overwrite").parquet(
            _PAYMENTS.path(staging_dir.uri)
        )
        (staging_dir / "_complete").write_text("")

    def aggregate_payments(payments: DataFrame, run: StreamRun) -> None:
        totals = (
            with_clock(payments, "due_at", run)
            .groupBy("recording_id", "gem_pack_id", clock_window(size_s))
            .agg(*sales_aggregates(), F.max("tick").alias("last_tick"))
        )
        window_tick = unix_seconds("window_start").alias("window_tick")
        columns = [
            "recording_id",
            "gem_pack_id",
            window_tick,
            "purchases",
            "revenue",
            "last_tick",
        ]
        run.write(with_window_bounds(totals).select(*columns), "totals")

    replay_into(run, staging_dir.uri, [_PAYMENTS], aggregate_payments)


def recording_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per recording, pack and four-tick window, treating every valid line as a purchase.

    Computes the totals expected from replaying the recording, without waiting for real-time playback.
    ``window_tick`` is a window's first tick.
    """
    run = StreamRun(create_scratch_folder(spark, "recording-revenue"))
    aggregate_recordings(RECORDING_LINES.read_for_parsing(spark, data_dir), run)
    return run.read("totals")


RECORDING_REVENUE_STREAM_SQL = f"""
SELECT recording_id, gem_pack_id, tick // 4 * 4 AS window_tick, count(*) AS purchases,
       coalesce(sum(price), 0) AS revenue, max(tick) AS last_tick
FROM ({PAYMENTS_SQL}) GROUP BY ALL
"""
