"""Encoding and decoding of the wire format: newline-delimited JSON with purchases and ads interleaved.

A purchase is ``{"userID": 5120, "gemPackID": 7, "price": 3.5, "time": 1742342400.25}``. An ad has the
same keys except ``price``; a record with a null price is still a purchase. All functions support both
batch and streaming DataFrames.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    posexplode_outer,
    raise_error,
    struct,
    when,
)

from gemtally.functions.duckdb_sql import (
    floor_time_sql,
    json_int_sql,
    json_members_sql,
    json_number_sql,
    json_token_sql,
)
from gemtally.functions.json_text import (
    NumberField,
    split_concatenated_objects,
    is_blank,
    numbers_to_json,
    with_json_numbers,
)
from gemtally.functions.times import MILLISECOND, floor_time, from_epoch_seconds
from gemtally.sources.activity import AD, PURCHASE, USER_AND_PACK, is_ad, is_purchase

# Record fields, in the order that producers serialize them.
WIRE_FIELDS = (
    NumberField("userID", "user_id", "int"),
    NumberField("gemPackID", "gem_pack_id", "int"),
    NumberField("price", "price", optional=True),
    NumberField("time", "event_s"),
)
# Epoch seconds stay below this until the year 2286, so larger values must be in another unit.
MAX_EPOCH_SECONDS = 1e10


def decode_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the ``payload`` of each wire line with its parsed fields.

    Valid lines get ``kind``, ``user_id``, ``gem_pack_id``, ``price`` and ``event_s``. For invalid lines
    these are null, and the ``rejected`` struct holds the raw line and the rejection reason. If ``strict``
    is set, an invalid line fails the query instead.
    """
    is_valid = col("reason").isNull()
    return _with_reason(lines, _reason_if_invalid(), strict).select(
        *(name for name in lines.columns if name != "payload"),
        when(is_valid, _kind()).alias("kind"),
        *(
            when(is_valid, col(field.column)).alias(field.column)
            for field in WIRE_FIELDS
        ),
        _rejected_struct(),
    )


def decode_lines_with_repair(lines: DataFrame) -> DataFrame:
    """Split the concatenated JSON objects in each line and decode them leniently.

    Accepts quoted numbers and treats timestamps too large for epoch seconds as milliseconds. Returns one
    row per object with a 1-based ``piece_no``, or a single row for a line with no objects. ``kind`` is
    null for rows that are still invalid after repair.
    """
    exploded = lines.select(
        "*",
        posexplode_outer(split_concatenated_objects(col("payload"))).alias(
            "place", "piece"
        ),
    )
    raw_time = col("event_s")
    lenient_fields = [replace(field, may_be_quoted=True) for field in WIRE_FIELDS]
    epoch_seconds = when(
        F.abs(raw_time) >= MAX_EPOCH_SECONDS, raw_time / 1000
    ).otherwise(raw_time)
    repaired = with_json_numbers(exploded, "piece", lenient_fields).withColumn(
        "event_s", epoch_seconds
    )
    return repaired.select(
        *lines.columns,
        (col("place") + 1).alias("piece_no"),
        when(_reason_if_invalid().isNull(), _kind()).alias("kind"),
        *(field.column for field in WIRE_FIELDS),
    )


def inspect_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Like ``decode_lines``, but reject only invalid JSON and return any fields that can be parsed."""
    return _with_reason(lines, _reason_if_not_json(), strict).select(
        "line_id",
        "ingest_ts",
        "json_kind",
        *(field.column for field in WIRE_FIELDS),
        "has_price",
        _rejected_struct(),
    )


def filter_accepted_lines(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("rejected").isNull()).drop("rejected")


def filter_rejected_lines(decoded: DataFrame) -> DataFrame:
    """Return rejected lines in the quarantine schema: line_id, feed_id, ingest_ts, reason and payload."""
    return decoded.filter(col("rejected").isNotNull()).select("rejected.*")


def typed_purchases(decoded: DataFrame) -> DataFrame:
    """Return decoded purchases in the ``purchases`` schema, using ``line_id`` as ``purchase_id``."""
    return _to_typed_records(decoded.filter(is_purchase()), PURCHASE, "price")


def typed_ads(decoded: DataFrame) -> DataFrame:
    """Return decoded ads in the ``ads`` schema, using ``line_id`` as ``ad_id``."""
    return _to_typed_records(decoded.filter(is_ad()), AD)


def encode_record() -> Column:
    """Serialize a row with ``kind``, ``user_id``, ``gem_pack_id``, ``price`` and ``event_s`` to a wire line."""
    ad_fields = [field for field in WIRE_FIELDS if not field.optional]
    return when(is_purchase(), numbers_to_json(WIRE_FIELDS)).otherwise(
        numbers_to_json(ad_fields)
    )


def _kind() -> Column:
    return when(col("has_price"), PURCHASE).otherwise(AD)


def _reason_if_invalid() -> Column:
    has_invalid_price = col("has_price") & ~col("price_is_null") & col("price").isNull()
    return (
        _reason_if_not_json()
        .when(col("json_kind") != "object", "not_object")
        .when(col("user_id").isNull(), "bad_user")
        .when(col("gem_pack_id").isNull(), "bad_pack")
        .when(
            col("event_s").isNull() | (F.abs("event_s") >= MAX_EPOCH_SECONDS),
            "bad_time",
        )
        .when(has_invalid_price, "bad_price")
    )


def _reason_if_not_json() -> Column:
    return when(
        col("json_kind").isNull(),
        when(is_blank(col("payload")), "empty").otherwise("malformed"),
    )


def _with_reason(lines: DataFrame, reason: Column, strict: bool) -> DataFrame:
    if strict:
        message = format_string(
            "invalid line %d of feed %d: %s", "line_id", "feed_id", reason
        )
        reason = when(reason.isNotNull(), raise_error(message).cast("string"))
    return with_json_numbers(lines, "payload", WIRE_FIELDS).withColumn("reason", reason)


def _rejected_struct() -> Column:
    rejected_line = struct("line_id", "feed_id", "ingest_ts", "reason", "payload")
    return when(col("reason").isNotNull(), rejected_line).alias("rejected")


def _to_typed_records(records: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    return records.select(
        col("line_id").alias(f"{kind}_id"),
        *USER_AND_PACK,
        *extra_cols,
        from_epoch_seconds("event_s").alias(f"{kind}_time"),
        floor_time("ingest_ts", MILLISECOND).alias("process_time"),
    )


CHECKED_LINES_SQL = f"""
SELECT *, CASE
    WHEN coalesce(trim(payload, E' \\t\\r\\n'), '') = '' THEN 'empty'
    WHEN json_kind IS NULL THEN 'malformed'
    WHEN json_kind <> 'object' THEN 'not_object'
    WHEN user_id IS NULL THEN 'bad_user'
    WHEN gem_pack_id IS NULL THEN 'bad_pack'
    WHEN event_s IS NULL OR abs(event_s) >= 1e10 THEN 'bad_time'
    WHEN price IS NULL AND {json_token_sql("price")} <> 'null' THEN 'bad_price' END AS reason
FROM (
    SELECT *, {json_int_sql("userID")} AS user_id, {json_int_sql("gemPackID")} AS gem_pack_id,
           {json_number_sql("price")} AS price, {json_number_sql("time")} AS event_s,
           coalesce(list_contains(member_keys, 'price'), false) AS has_price
    FROM ({json_members_sql("wire_lines")}))
"""

VALID_RECORDS_SQL = f"""
SELECT line_id, feed_id, ingest_ts, if(has_price, 'purchase', 'ad') AS kind, user_id, gem_pack_id, price,
       event_s, make_timestamp(trunc(event_s * 1000)::BIGINT * 1000) AS event_time,
       {floor_time_sql("ingest_ts", 0.001)} AS process_time, {floor_time_sql("ingest_ts", 4)} AS window_start
FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL
"""
