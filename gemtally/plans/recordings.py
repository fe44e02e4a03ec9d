"""Load CSV recordings, and plan and prepare their replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lpad,
    shiftleft,
    timestamp_seconds,
    when,
    xxhash64,
)

from gemtally.functions.numbers import floor_div, uniform_draw
from gemtally.functions.times import HOUR
from gemtally.operators.joins import lookup_join
from gemtally.operators.ranges import explode_range
from gemtally.operators.sequences import (
    MAX,
    SUM,
    Previous,
    Running,
    Sequences,
    position,
)
from gemtally.sinks.tables import replace_partitions
from gemtally.sources.activity import AD, PURCHASE
from gemtally.sources.feeds import check_weights
from gemtally.sources.recordings import (
    CHECKED_RECORDINGS_SQL,
    OK,
    PAYMENTS_SQL,
    decode_recordings,
    read_payments,
)
from gemtally.sources.tables import RECORDING_LINES, WIRE_LINES, Table
from gemtally.sources.wire import encode_record
from gemtally.storage import SharedPath, cached, materialize, create_scratch_folder

_LINE_KEY_SCHEMA = "recording_id bigint, line_no bigint"
# Number of low bits in a replayed line's ID that hold the line number. The remaining bits hold the recording ID.
_LINE_NO_BITS = 40


def load_recordings(lines: DataFrame, folder: SharedPath) -> None:
    """Write valid and invalid lines to separate tables, overwriting existing rows for these recordings.

    A single pass writes ``recordings/table=payments`` and ``recordings/table=quarantine``, each
    partitioned by recording. The raw CSV text is retained only for invalid lines.
    """
    is_valid = col("status") == OK
    table_name = when(is_valid, "payments").otherwise("quarantine")
    invalid_text = when(~is_valid, col("csv_text"))
    decoded = decode_recordings(lines).withColumns(
        {"table": table_name, "csv_text": invalid_text}
    )
    path = (folder / "recordings").uri
    recording_ids = lines.select("recording_id")
    replace_partitions(decoded, path, "table", "recording_id", covered=recording_ids)


def read_stored_payments(folder: SharedPath) -> DataFrame:
    """Read the valid lines written by ``load_recordings``."""
    return _read_stored_table(
        folder,
        Table(
            "payments",
            f"{_LINE_KEY_SCHEMA}, user_id int, gem_pack_id int, price double, tick bigint",
        ),
    )


def read_quarantined_lines(folder: SharedPath) -> DataFrame:
    """Read the invalid lines written by ``load_recordings``."""
    return _read_stored_table(
        folder,
        Table("quarantine", f"{_LINE_KEY_SCHEMA}, status string, csv_text string"),
    )


def _read_stored_table(folder: SharedPath, table: Table) -> DataFrame:
    all_lines = folder.spark.read.schema(f"{table.schema}, table string").parquet(
        (folder / "recordings").uri
    )
    return all_lines.filter(col("table") == table.name).select(*table.columns)


def write_replay(
    lines: DataFrame,
    folder: SharedPath,
    p_purchase: float = 0.8,
    p_ad: float = 0.2,
    start_s: float = 0,
    seed: int = 1,
) -> DataFrame:
    """Load recordings into ``folder`` and convert them to a ``wire_lines`` table there, one feed per recording.

    Each payment is labelled a purchase or an ad by deterministic weighted sampling, and arrives at ``start_s``
    plus its tick. The table is partitioned by tick hour, with sortable partition names, and ``streaming.replay``
    feeds it to a job in tick order. A rerun overwrites only the given recordings. Returns the table.
    """
    check_weights(p_purchase, p_ad)
    load_recordings(lines, folder)
    with cached(lines.select("recording_id").distinct()) as recording_ids:
        payments = lookup_join(
            read_stored_payments(folder), recording_ids, ["recording_id"], "inner"
        )
        wire_lines = _to_wire_lines(
            payments.withColumn("tick_hour", _tick_hour()), p_purchase, start_s, seed
        )
        return replace_partitions(
            wire_lines,
            WIRE_LINES.path(folder.uri),
            "tick_hour",
            "recording_id",
            covered=recording_ids,
        )


def _line_id() -> Column:
    """Pack recording ID and line number into a deterministic, order-preserving ID, or a negative hash if out of range."""
    recording_id = col("recording_id")
    line_no = col("line_no")
    is_in_range = recording_id.between(
        0, 2 ** (63 - _LINE_NO_BITS) - 1
    ) & line_no.between(0, 2**_LINE_NO_BITS - 1)
    negative_hash = xxhash64(recording_id, line_no).bitwiseOR(-(2**63))
    return when(
        is_in_range, shiftleft(recording_id, _LINE_NO_BITS).bitwiseOR(line_no)
    ).otherwise(negative_hash)


def _tick_hour() -> Column:
    """Return the tick's hour, zero-padded so that partition names sort chronologically."""
    return lpad(floor_div("tick", HOUR).cast("string"), 6, "0")


def _to_wire_lines(
    payments: DataFrame, p_purchase: float, start_s: float, seed: int
) -> DataFrame:
    is_purchase = uniform_draw(seed, "recording_id", "line_no") < p_purchase
    labelled = payments.withColumns(
        {
            "kind": when(is_purchase, PURCHASE).otherwise(AD),
            "event_s": col("tick") + float(start_s),
        }
    )
    return labelled.withColumns(
        {
            "line_id": _line_id(),
            "feed_id": col("recording_id"),
            "ingest_ts": timestamp_seconds("event_s"),
            "payload": encode_record(),
        }
    )


def compute_load_per_tick(payments: DataFrame) -> DataFrame:
    """Compute the record count, amount and cumulative count per recording and tick, including empty ticks."""
    tick_totals = payments.groupBy("recording_id", "tick").agg(
        count("*").alias("records"), F.sum("price").alias("amount")
    )
    cumulative = Sequences.of(
        materialize(tick_totals, "busy-ticks"), ["recording_id"], ["tick"]
    ).scan(so_far=Running(SUM, "records"), busy_before=Previous("tick"))
    all_ticks = explode_range(
        cumulative.rows, coalesce(col("busy_before") + 1, lit(0)), col("tick"), "second"
    )
    is_gap = col("second") < col("tick")
    return all_ticks.select(
        "recording_id",
        col("second").alias("tick"),
        when(is_gap, 0).otherwise(col("records")).alias("records"),
        when(is_gap | col("amount").isNull(), 0.0)
        .otherwise(col("amount"))
        .alias("amount"),
        (col("so_far") - when(is_gap, col("records")).otherwise(0)).alias(
            "records_so_far"
        ),
    )


def compute_release_schedule(payments: DataFrame, per_second: int) -> DataFrame:
    """Compute the second in which each payment leaves a FIFO queue rate-limited to ``per_second``.

    Release slots are numbered consecutively across seconds. Line n takes the first slot of its tick or the slot
    after line n - 1, whichever is later, so its slot is n plus a running maximum and requires no iteration.
    """
    if per_second < 1:
        raise ValueError("the rate limit must be at least 1 per second")
    lines = materialize(
        payments.select("recording_id", "line_no", "tick"), "queued-payments"
    )
    queued = (
        Sequences.of(lines, ["recording_id"], ["tick", "line_no"])
        .scan(place=position())
        .scan(skipped=Running(MAX, col("tick") * per_second - col("place")))
    )
    release_second = floor_div(col("place") + col("skipped"), per_second)
    wait_s = release_second - col("tick")
    return queued.rows.select(
        *lines.columns, release_second.alias("release_second"), wait_s.alias("wait_s")
    )


def recording_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all recordings and return every line with its status and, if valid, its typed values.

    The status is ok, or the first validation error among no_time_column, bad_user, bad_pack, bad_price and
    bad_tick. An empty price is allowed and becomes null.
    """
    folder = create_scratch_folder(spark, "recordings")
    load_recordings(RECORDING_LINES.read_for_parsing(spark, data_dir), folder)
    valid_lines = read_stored_payments(folder).withColumn("status", lit(OK))
    return (
        read_quarantined_lines(folder)
        .drop("csv_text")
        .unionByName(valid_lines, allowMissingColumns=True)
    )


def recording_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid recorded payment to a wire line, labelling about 80% as purchases.

    Provides realistic traffic bursts for load tests. Sampling depends only on the recording ID and line
    number, so labels are deterministic across runs.
    """
    wire_lines = write_replay(
        RECORDING_LINES.read_for_parsing(spark, data_dir),
        create_scratch_folder(spark, "recording-replay"),
    )
    price = col("price").alias("recorded_price")
    return wire_lines.select(
        "recording_id",
        "line_no",
        "tick",
        "user_id",
        "gem_pack_id",
        price,
        "kind",
        "payload",
    )


def recording_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second load that replaying each recording would generate.

    Use this to find peak load before a replay. Every second from 0 to the last valid tick has a row, with
    zeros if it has no records.
    """
    return compute_load_per_tick(read_payments(spark, data_dir))


def recording_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's release time and queueing delay at five payments per second per recording.

    Shows how much a rate limit would delay a bursty recording. Payments are queued by tick and then line
    number, and none are dropped.
    """
    return compute_release_schedule(read_payments(spark, data_dir), per_second=5)


RECORDING_LOAD_SQL = CHECKED_RECORDINGS_SQL

RECORDING_TICKS_SQL = f"""
WITH payments AS ({PAYMENTS_SQL})
SELECT recording_id, tick, count(line_no) AS records, coalesce(sum(price), 0) AS amount,
       sum(records) OVER (PARTITION BY recording_id ORDER BY tick)::BIGINT AS records_so_far
FROM (SELECT recording_id, unnest(range(max(tick) + 1)) AS tick FROM payments GROUP BY recording_id)
LEFT JOIN payments USING (recording_id, tick)
GROUP BY recording_id, tick
"""

# A line is released at its tick or one second after the line five positions ahead of it, whichever is later.
RECORDING_RATE_LIMIT_SQL = f"""
SELECT recording_id, line_no, tick,
       place // 5 + max(tick - place // 5) OVER (PARTITION BY recording_id, place % 5 ORDER BY place) AS release_second,
       release_second - tick AS wait_s
FROM (SELECT *, row_number() OVER (PARTITION BY recording_id ORDER BY tick, line_no) AS place FROM ({PAYMENTS_SQL}))
"""
