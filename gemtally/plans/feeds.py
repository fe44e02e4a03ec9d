"""Reports comparing feeds with their settings: budget, pacing, event mix, throughput and backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    octet_length,
    sqrt,
    timestamp_seconds,
    try_divide,
    when,
)

from gemtally.functions.columns import record
from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.functions.numbers import floor_div
from gemtally.functions.times import (
    MINUTE,
    WINDOW_SECONDS,
    floor_time,
    micros,
    micros_between,
    period_index,
)
from gemtally.operators.joins import lookup_join
from gemtally.operators.sequences import (
    FROM_CURRENT_ROW,
    MIN,
    SUM,
    Running,
    Sequences,
    position,
)
from gemtally.sources.activity import kind_counts
from gemtally.sources.feeds import (
    DEFAULT_WEIGHT,
    WEIGHT_TOLERANCE,
    budget,
    effective_rate,
    target_rate,
)
from gemtally.sources.tables import FEEDS, WIRE_LINES
from gemtally.sources.wire import VALID_RECORDS_SQL, filter_accepted_lines, decode_lines
from gemtally.storage import materialize

# Flag a feed as off_mix when its purchase count is more than this many standard deviations from the binomial mean.
MIX_Z_SCORE_THRESHOLD = 4


def limit_lines_to_budget(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each feed's earliest lines up to its budget, with a 1-based ``seq_no``.

    Per-minute counts identify the minute in which the budget is exhausted. Later lines, which make up
    nearly all of a long history, are filtered out before the shuffle and sort.
    """
    minute = period_index("ingest_ts", MINUTE)
    sent_before = F.sum("count").over(
        Window.partitionBy("feed_id").orderBy("minute")
    ) - col("count")
    cutoff_minutes = (
        lookup_join(
            lines.groupBy("feed_id", minute.alias("minute")).count(), feeds, ["feed_id"]
        )
        .withColumn("sent_before", sent_before)
        .filter(col("sent_before") < budget())
        .groupBy("feed_id", budget().alias("budget"))
        .agg(F.max("minute").alias("last_minute"))
    )
    lines_with_cutoff = lookup_join(
        lines, materialize(cutoff_minutes, "budget-ends"), ["feed_id"], "inner"
    )
    numbered = _build_arrival_sequences(
        lines_with_cutoff.filter(minute <= col("last_minute"))
    ).scan(seq_no=position())
    return numbered.rows.filter(col("seq_no") <= col("budget")).select(
        *lines.columns, "seq_no"
    )


def _build_arrival_sequences(lines: DataFrame) -> Sequences:
    return Sequences.of(lines, ["feed_id"], ["ingest_ts", "line_id"])


def _with_feed_settings(df: DataFrame, data_dir: str) -> DataFrame:
    return lookup_join(df, FEEDS.read(df.sparkSession, data_dir), ["feed_id"])


def feed_budget_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each feed to its line budget, numbering lines from 1 in arrival order.

    Makes runs of different lengths comparable. Malformed and duplicate lines count toward the budget.
    Feeds without settings use the default budget.
    """
    return limit_lines_to_budget(
        WIRE_LINES.read(spark, data_dir).drop("payload"), FEEDS.read(spark, data_dir)
    )


def feed_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's scheduled send time at its feed's configured rate and its lag behind that schedule.

    A growing ``behind_s`` means the producer or network could not sustain the rate. Times are in seconds
    since the feed's first line.
    """
    lines = WIRE_LINES.read(spark, data_dir).drop("payload")
    numbered = _build_arrival_sequences(lines).scan(
        place=position(), began=Running(MIN, "ingest_ts")
    )
    planned_second = floor_div(col("place") - 1, effective_rate())
    actual_second = floor_div(micros_between("began", "ingest_ts"), micros(1))
    return _with_feed_settings(numbered.rows, data_dir).select(
        "line_id",
        "feed_id",
        effective_rate().alias("effective_rate"),
        planned_second.alias("planned_second"),
        actual_second.alias("actual_second"),
        (actual_second - planned_second).alias("behind_s"),
    )


def feed_mix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's purchase and ad weights and check that its traffic matches them.

    Detects misconfigured producers that would invalidate a load test. The status is the first match
    among unlisted, bad_weights, silent, off_mix and ok. Only valid lines are counted.
    """
    counts = (
        decode_lines(WIRE_LINES.read_for_parsing(spark, data_dir))
        .groupBy("feed_id")
        .agg(*kind_counts())
    )
    feed_settings = FEEDS.read(spark, data_dir).withColumn("is_listed", lit(True))
    p, q = (coalesce(weight, lit(DEFAULT_WEIGHT)) for weight in ("p_purchase", "p_ad"))
    purchases = col("purchases")
    total = col("purchases") + col("ads")
    status = (
        when(col("is_listed").isNull(), "unlisted")
        .when(
            ~p.between(0, 1) | ~q.between(0, 1) | (F.abs(p + q - 1) > WEIGHT_TOLERANCE),
            "bad_weights",
        )
        .when(total == 0, "silent")
        .when(
            F.abs(purchases - total * p)
            > MIX_Z_SCORE_THRESHOLD * sqrt(total * p * (1 - p)),
            "off_mix",
        )
        .otherwise("ok")
    )
    return (
        counts.join(feed_settings, "feed_id", "full")
        .fillna(0, ["purchases", "ads"])
        .select(
            *counts.columns,
            try_divide(purchases, total).alias("purchase_share"),
            status.alias("status"),
        )
    )


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, byte count and the fraction of the target rate achieved per feed and window.

    ``attained`` is 1 when a feed is on target. Invalid lines are included, and each line counts one extra
    byte for its line terminator.
    """
    line_bytes = coalesce(octet_length("payload"), lit(0)) + 1
    throughput = (
        WIRE_LINES.read(spark, data_dir)
        .groupBy(
            "feed_id", floor_time("ingest_ts", WINDOW_SECONDS).alias("window_start")
        )
        .agg(count("*").alias("line_count"), F.sum(line_bytes).alias("wire_bytes"))
    )
    attained = col("line_count") / (target_rate() * float(WINDOW_SECONDS))
    return _with_feed_settings(throughput, data_dir).select(
        *throughput.columns,
        target_rate().alias("target_rate"),
        attained.alias("attained"),
    )


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's records created but not yet ingested at each window end, with their oldest event time.

    A record is pending over a contiguous range of window ends. It contributes +1 at the last one and
    -1 just before the first, so a reverse cumulative sum gives the backlog regardless of how long
    records are delayed.
    """
    created = floor(col("event_s") / WINDOW_SECONDS)
    arrived = period_index("ingest_ts", WINDOW_SECONDS)
    pending_intervals = (
        filter_accepted_lines(
            decode_lines(WIRE_LINES.read_for_parsing(spark, data_dir))
        )
        .groupBy(
            "feed_id",
            least(created, arrived).alias("created"),
            arrived.alias("arrived"),
        )
        .agg(count("*").alias("lines"), F.min("event_s").alias("oldest"))
    )
    boundary_events = array(
        record(
            end_no=col("arrived"),
            change=col("lines"),
            event_s=col("oldest"),
            is_reported=False,
        ),
        record(
            end_no=col("created"), change=-col("lines"), event_s=None, is_reported=False
        ),
        record(end_no=col("arrived") + 1, change=0, event_s=None, is_reported=True),
    )
    deltas = (
        pending_intervals.select("feed_id", inline(boundary_events))
        .groupBy("feed_id", "end_no")
        .agg(
            F.sum("change").alias("change"),
            F.min("event_s").alias("event_s"),
            F.max("is_reported").alias("is_reported"),
        )
    )
    backlog = Sequences.of(
        materialize(deltas, "backlog-changes"), ["feed_id"], ["end_no"]
    ).scan(
        backlog=Running(SUM, "change", FROM_CURRENT_ROW),
        oldest=Running(MIN, "event_s", FROM_CURRENT_ROW),
    )
    return backlog.rows.filter("is_reported").select(
        "feed_id",
        timestamp_seconds(col("end_no") * WINDOW_SECONDS).alias("window_end"),
        "backlog",
        when(col("backlog") > 0, col("oldest")).alias("oldest_event_s"),
    )


FEED_BUDGET_CUT_SQL = """
SELECT line_id, feed_id, ingest_ts, row_number() OVER (PARTITION BY feed_id ORDER BY ingest_ts, line_id) AS seq_no
FROM wire_lines LEFT JOIN feeds USING (feed_id)
QUALIFY seq_no <= coalesce(budget, 100000000)
"""

FEED_PACING_SQL = """
SELECT line_id, feed_id, (senders * ceil(rate / senders))::BIGINT AS effective_rate,
       (row_number() OVER feed - 1) // effective_rate AS planned_second,
       (epoch_us(ingest_ts) - epoch_us(min(ingest_ts) OVER feed)) // 1000000 AS actual_second,
       actual_second - planned_second AS behind_s
FROM (SELECT *, if(target_rate >= 1, target_rate, 3000) AS rate, if(producers >= 1, producers, 16) AS senders
      FROM wire_lines LEFT JOIN feeds USING (feed_id))
WINDOW feed AS (PARTITION BY feed_id ORDER BY ingest_ts, line_id)
"""

FEED_MIX_AUDIT_SQL = f"""
SELECT feed_id, purchases, n - purchases AS ads, purchases / nullif(n, 0) AS purchase_share, CASE
       WHEN feed_id NOT IN (SELECT feed_id FROM feeds) THEN 'unlisted'
       WHEN p NOT BETWEEN 0 AND 1 OR q NOT BETWEEN 0 AND 1 OR abs(p + q - 1) > 1e-9 THEN 'bad_weights'
       WHEN n = 0 THEN 'silent'
       WHEN abs(purchases - n * p) > 4 * sqrt(n * p * (1 - p)) THEN 'off_mix' ELSE 'ok' END AS status
FROM (SELECT feed_id, coalesce(p_purchase, 0.5) AS p, coalesce(p_ad, 0.5) AS q,
             count(kind) AS n, count(*) FILTER (kind = 'purchase') AS purchases
      FROM (SELECT feed_id FROM feeds UNION SELECT feed_id FROM wire_lines)
      LEFT JOIN feeds USING (feed_id) LEFT JOIN ({VALID_RECORDS_SQL}) USING (feed_id)
      GROUP BY ALL)
"""

FEED_THROUGHPUT_SQL = f"""
SELECT feed_id, window_start, count(*) AS line_count, sum(strlen(coalesce(payload, '')) + 1)::BIGINT AS wire_bytes,
       rate AS target_rate, line_count / (4 * rate::DOUBLE) AS attained
FROM (SELECT *, {floor_time_sql("ingest_ts", 4)} AS window_start, if(target_rate >= 1, target_rate, 3000) AS rate
      FROM wire_lines LEFT JOIN feeds USING (feed_id))
GROUP BY feed_id, window_start, rate
"""

FEED_BACKLOG_SQL = f"""
WITH records AS ({VALID_RECORDS_SQL})
SELECT ends.feed_id, window_end, count(line_id) AS backlog, min(event_s) AS oldest_event_s
FROM (SELECT DISTINCT feed_id, window_start + INTERVAL 4 SECOND AS window_end FROM records) ends
LEFT JOIN records ON records.feed_id = ends.feed_id
     AND event_s < epoch_us(window_end) / 1e6 AND epoch_us(ingest_ts) >= epoch_us(window_end)
GROUP BY ALL
"""
