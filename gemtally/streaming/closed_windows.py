"""Run a user-supplied SQL query or calculation over the records of each arrival window as it closes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gemtally.operators.disorder import event_disorder
from gemtally.operators.windows import (
    TumblingWindow,
    WindowCalculation,
    apply_per_window,
    tumble,
)
from gemtally.sources.activity import is_purchase
from gemtally.sources.tables import WIRE_LINES
from gemtally.sources.wire import (
    VALID_RECORDS_SQL,
    filter_accepted_lines,
    decode_lines,
    filter_rejected_lines,
    typed_ads,
    typed_purchases,
)
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.replay import replay
from gemtally.streaming.run import StreamRun

ARRIVAL_WINDOW = TumblingWindow(time="ingest_ts")

MATCHES_PER_PACK = """
SELECT p.gem_pack_id, p.window_start,
       count(a.ad_id) AS pairs,
       count_if(a.ad_id IS NULL) AS unmatched_purchases,
       coalesce(sum(p.price) FILTER (WHERE a.ad_id IS NULL), 0) AS unmatched_revenue,
       max(greatest(p.process_time, a.process_time)) AS max_process_time
FROM purchases p
LEFT JOIN ads a ON a.user_id = p.user_id AND a.gem_pack_id = p.gem_pack_id AND a.window_start = p.window_start
GROUP BY p.gem_pack_id, p.window_start
"""


def split_closed_and_open_windows(
    batch: MicroBatch, window: TumblingWindow
) -> tuple[DataFrame, DataFrame]:
    """Split a batch's new and buffered decoded records into windows that close now and windows still open.

    Invalid lines are appended to ``quarantine``, and records for already closed windows to ``late``.
    """
    batch.append("quarantine", filter_rejected_lines(batch.arrived))
    records = batch.with_held(
        filter_accepted_lines(
            batch.on_time(col("rejected").isNull() & (window.end <= batch.settled))
        )
    )
    return records.filter(window.end <= batch.frontier), records.filter(
        window.end > batch.frontier
    )


def run_stream_sql(
    lines: DataFrame,
    run: StreamRun,
    text: str,
    window: TumblingWindow = ARRIVAL_WINDOW,
    strict: bool = False,
) -> None:
    """Run Spark SQL over ``purchases`` and ``ads`` whenever windows close, and append its rows to ``results``.

    Both views expose their typed columns plus ``window_start``, ``window_end`` and ``window_time``. The query
    sees only complete windows, each exactly once. A query that joins and groups by ``window_start`` therefore
    returns the same rows as it would over stored tables, regardless of micro-batch boundaries.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        closed_records, open_records = split_closed_and_open_windows(batch, window)
        for view_name, to_typed in (("purchases", typed_purchases), ("ads", typed_ads)):
            tumble(
                to_typed(closed_records), TumblingWindow(window.size_s, window.offset_s)
            ).createOrReplaceTempView(view_name)
        batch.append("results", closed_records.sparkSession.sql(text))
        return open_records

    run_with_buffering(decode_lines(lines, strict), "ingest_ts", run, process_batch)


def calculate_per_window(
    lines: DataFrame,
    run: StreamRun,
    keys: Sequence[str],
    window: TumblingWindow,
    calculation: WindowCalculation,
    strict: bool = False,
) -> None:
    """Apply ``calculation`` to the purchases of each key and ``ingest_ts`` window, and append to ``results``.

    It receives the decoded lines of closed windows, so any calculation supported by ``apply_per_window`` works.
    """

    def process_batch(batch: MicroBatch) -> DataFrame:
        closed_records, open_records = split_closed_and_open_windows(batch, window)
        batch.append(
            "results",
            apply_per_window(
                closed_records.filter(is_purchase()), keys, window, calculation
            ),
        )
        return open_records.filter(is_purchase())

    run_with_buffering(decode_lines(lines, strict), "ingest_ts", run, process_batch)


def measure_disorder(
    lines: DataFrame, run: StreamRun, size_s: float = ARRIVAL_WINDOW.size_s
) -> None:
    """Append out-of-order metrics for the purchases of each pack and window to ``results``."""
    calculate_per_window(
        lines,
        run,
        ["gem_pack_id"],
        TumblingWindow(size_s, time="ingest_ts"),
        event_disorder,
    )


def stream_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchase-ad pairs and unmatched purchases per pack and 4-second window, using SQL.

    A template for analysts' own queries over the live streams: ``MATCHES_PER_PACK`` is a plain left join.
    """
    return replay(
        spark, data_dir, [WIRE_LINES], partial(run_stream_sql, text=MATCHES_PER_PACK)
    ).read("results")


def window_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order metrics for the streamed purchases of each pack and 4-second window.

    ``inversions`` counts the pairs that arrived out of event-time order. ``displaced`` is the minimum
    number of purchases that must be removed to leave no inversions.
    """
    return replay(spark, data_dir, [WIRE_LINES], measure_disorder).read("results")


STREAM_SQL_JOB_SQL = f"""
WITH buyers AS (
    SELECT gem_pack_id, window_start, count(*) FILTER (kind = 'purchase') AS purchases,
           count(*) FILTER (kind = 'ad') AS ads, sum(price) AS revenue, max(process_time) AS newest
    FROM ({VALID_RECORDS_SQL}) GROUP BY user_id, gem_pack_id, window_start HAVING purchases > 0)
SELECT gem_pack_id, window_start, sum(purchases * ads)::BIGINT AS pairs,
       sum(if(ads = 0, purchases, 0))::BIGINT AS unmatched_purchases,
       coalesce(sum(revenue) FILTER (ads = 0), 0) AS unmatched_revenue, max(newest) AS max_process_time
FROM buyers GROUP BY ALL
"""
