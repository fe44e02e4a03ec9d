"""Streaming joins of purchases to ads on user and pack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gemtally.functions.times import WINDOW_SECONDS
from gemtally.operators.joins import prefilter_by_keys, skew_join
from gemtally.operators.purchase_ads import (
    INSERT,
    JOINED_TIMES,
    PURCHASE_COLUMNS,
    ad_columns,
    apply_join_changes,
    as_changes,
    join_ads,
    join_delta,
)
from gemtally.operators.revenue import line_revenue
from gemtally.operators.windows import TumblingWindow
from gemtally.plans.joins import SQL_WINDOW_JOIN_SQL
from gemtally.sources.activity import (
    AD,
    PURCHASE,
    USER_AND_PACK,
    union_activity,
    filter_by_kind,
)
from gemtally.sources.tables import ADS, PURCHASES, WIRE_LINES
from gemtally.sources.wire import (
    VALID_RECORDS_SQL,
    filter_accepted_lines,
    decode_lines,
    filter_rejected_lines,
    typed_ads,
    typed_purchases,
)
from gemtally.storage import cached
from gemtally.streaming.closed_windows import split_closed_and_open_windows
from gemtally.streaming.holding import MicroBatch, run_with_buffering
from gemtally.streaming.past import BatchHistory
from gemtally.streaming.replay import replay
from gemtally.streaming.run import StreamRun


def join_lines(
    lines: DataFrame, run: StreamRun, strict: bool = False, show_schemas: bool = False
) -> None:
    """Run an unbounded left join, and append each micro-batch's inserts and deletes to ``changes``.

    An unmatched purchase is inserted with null ad columns, and that row is deleted when its first
    ad arrives. Records never expire, so the history is stored in the ``records`` table rather than in keyed
    state, where a hot key would overload a single task. ``show_schemas`` first prints the schemas of the
    typed purchases and ads.
    """
    decoded = decode_lines(lines, strict)
    if show_schemas:
        typed_purchases(decoded).printSchema()
        typed_ads(decoded).printSchema()
    history = BatchHistory(run, "records", USER_AND_PACK)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records = filter_accepted_lines(batch_df)
        run.append("records", new_records, batch_id)
        run.append("quarantine", filter_rejected_lines(batch_df), batch_id)
        if batch_id == 0:
            run.append(
                "changes",
                as_changes(join_ads(*_split_purchases_and_ads(new_records)), INSERT),
                batch_id,
            )
            return
        history.compact(batch_id)
        with cached(
            prefilter_by_keys(
                history.before(batch_id, near=new_records), new_records, USER_AND_PACK
            )
        ) as existing_records:
            run.append(
                "changes",
                join_delta(
                    *_split_purchases_and_ads(existing_records),
                    *_split_purchases_and_ads(new_records),
                ),
                batch_id,
            )

    run.execute(decoded, write_batch, cache=True)


def join_line_windows(
    lines: DataFrame,
    run: StreamRun,
    size_s: float = WINDOW_SECONDS,
    strict: bool = False,
) -> None:
    """Join within arrival windows and append to ``joined``. Only records in open windows are buffered."""
    window = TumblingWindow(size_s, time="ingest_ts")

    def process_batch(batch: MicroBatch) -> DataFrame:
        closed_records, open_records = split_closed_and_open_windows(batch, window)
        batch.append("joined", _join_windows(closed_records, size_s))
        return open_records

    run_with_buffering(decode_lines(lines, strict), "ingest_ts", run, process_batch)


def serve_all_modes(
    lines: DataFrame,
    run: StreamRun,
    size_s: float = WINDOW_SECONDS,
    strict: bool = False,
) -> None:
    """Append the ``records``, ``revenue`` and ``joined`` rows of each closed window, reading the stream once.

    The three outputs share a checkpoint, and ``run.read`` exposes a batch only after it is written to all
    of them, so they always cover the same windows.
    """
    window = TumblingWindow(size_s, time="ingest_ts")

    def process_batch(batch: MicroBatch) -> DataFrame:
        closed_records, open_records = split_closed_and_open_windows(batch, window)
        batch.append("records", closed_records.withColumn("window_start", window.start))
        batch.append("revenue", line_revenue(closed_records, window))
        batch.append("joined", _join_windows(closed_records, size_s))
        return open_records

    run_with_buffering(decode_lines(lines, strict), "ingest_ts", run, process_batch)


def count_outputs(run: StreamRun) -> DataFrame:
    """Return per-window row counts and total revenue for the three outputs of ``serve_all_modes``."""
    one = lit(1).cast("long")
    records = run.read("records").select("window_start", one.alias("records"))
    revenue = run.read("revenue").select(
        "window_start", one.alias("revenue_rows"), "revenue"
    )
    joined = run.read("joined").select("window_start", one.alias("join_rows"))
    combined = records.unionByName(revenue, allowMissingColumns=True).unionByName(
        joined, allowMissingColumns=True
    )
    return (
        combined.groupBy("window_start")
        .agg(*(F.sum(name).alias(name) for name in combined.columns[1:]))
        .fillna(0)
    )


def join_typed_streams(
    purchases: DataFrame, ads: DataFrame, run: StreamRun, size_s: float = WINDOW_SECONDS
) -> None:
    """Join two typed streams within arrival windows, appending each result to ``joined`` as early as possible.

    A match is emitted as soon as both rows have arrived, and an unmatched purchase when its window closes.
    """
    window = TumblingWindow(size_s)
    join_keys = [*USER_AND_PACK, "window_start"]

    def process_batch(batch: MicroBatch) -> DataFrame:
        on_time = batch.on_time(is_late=window.end <= batch.settled)
        records = batch.with_held(
            on_time.withColumns({"window_start": window.start, "is_new": lit(True)})
        )
        purchase_records, ad_records = (
            filter_by_kind(records, kind).select(
                *columns, "window_start", col("is_new").alias(f"is_new_{kind}")
            )
            for kind, columns in ((PURCHASE, PURCHASE_COLUMNS), (AD, ad_columns()))
        )
        is_new_pair = col("is_new_purchase") | col("is_new_ad")
        should_emit = when(
            col("ad_id").isNull(), window.end <= batch.frontier
        ).otherwise(is_new_pair)
        joined = skew_join(purchase_records, ad_records, join_keys).filter(should_emit)
        batch.append(
            "joined", joined.select("purchase_id", "ad_id", *join_keys, *JOINED_TIMES)
        )
        return records.filter(window.end > batch.frontier).withColumn(
            "is_new", lit(False)
        )

    run_with_buffering(
        union_activity(purchases, ads), "process_time", run, process_batch
    )


def _split_purchases_and_ads(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    return typed_purchases(records), typed_ads(records)


def _join_windows(records: DataFrame, size_s: float) -> DataFrame:
    return join_ads(*_split_purchases_and_ads(records), TumblingWindow(size_s))


def join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join wire-line purchases to ads on user and pack, and return the result with all changes applied.

    Shows which buyers ever saw an ad for the pack, before or after buying. An unmatched purchase
    produces one row with null ad times. Duplicate lines produce duplicate rows.
    """
    changes = replay(spark, data_dir, [WIRE_LINES], join_lines).read("changes")
    return apply_join_changes(changes).select(*USER_AND_PACK, *JOINED_TIMES)


def window_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join wire-line purchases to ads on user, pack and 4-second arrival window.

    Preferred for long-running streams, since each window's state is evicted once it closes. A purchase
    without an ad in its window produces one row with null ad times.
    """
    joined = replay(spark, data_dir, [WIRE_LINES], join_line_windows).read("joined")
    return joined.select(*USER_AND_PACK, "window_start", *JOINED_TIMES)


def all_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute records, revenue and joined rows in one pass over the wire lines, and return per-window counts.

    Cheaper than running three jobs, and the counts show that the outputs are consistent. A window with only
    ads has records but no revenue or joined rows.
    """
    return count_outputs(replay(spark, data_dir, [WIRE_LINES], serve_all_modes))


def typed_window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the typed purchase and ad streams within 4-second arrival windows, emitting matches immediately.

    For consumers of already typed streams who can't wait for a window to close. A null user or pack
    never matches.
    """
    return replay(spark, data_dir, [PURCHASES, ADS], join_typed_streams).read("joined")


def _joined_lines_sql(*keys: str) -> str:
    return f"""
WITH records AS ({VALID_RECORDS_SQL})
SELECT {", ".join(keys)}, p.event_time AS purchase_time, p.process_time,
       a.event_time AS ad_time, a.process_time AS ad_process_time
FROM (FROM records WHERE kind = 'purchase') p LEFT JOIN (FROM records WHERE kind = 'ad') a USING ({", ".join(keys)})
"""


JOIN_JOB_SQL = _joined_lines_sql("user_id", "gem_pack_id")

WINDOW_JOIN_JOB_SQL = _joined_lines_sql("user_id", "gem_pack_id", "window_start")

TYPED_WINDOW_JOIN_STREAM_SQL = SQL_WINDOW_JOIN_SQL

ALL_MODES_JOB_SQL = f"""
SELECT window_start, records, revenue_rows, revenue, coalesce(join_rows, 0) AS join_rows
FROM (SELECT window_start, count(*) AS records, coalesce(sum(price), 0) AS revenue,
             count(DISTINCT gem_pack_id) FILTER (kind = 'purchase') AS revenue_rows
      FROM ({VALID_RECORDS_SQL}) GROUP BY ALL)
LEFT JOIN (SELECT window_start, count(*) AS join_rows FROM ({WINDOW_JOIN_JOB_SQL}) GROUP BY ALL) USING (window_start)
"""
