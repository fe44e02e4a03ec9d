"""Parsing of CSV recordings of card payments, whose headers vary between files.

The first three fields are user, pack and price, regardless of their header names. The tick (whole seconds
since the start of the recording) is read from the first field named ``time``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, transform, when

from gemtally.functions.columns import with_columns_no_pushdown
from gemtally.functions.csv_text import csv_fields, csv_value
from gemtally.operators.joins import lookup_join
from gemtally.sources.tables import RECORDING_LINES

TICK_HEADER = "time"
OK = "ok"
_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_OPTIONAL_PRICE_PATTERN = r"\A(?:-?[0-9]++(?:\.[0-9]++)?)?\z"


def decode_recordings(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a validation ``status`` and, if valid, user_id, gem_pack_id, price and tick."""
    is_header = col("line_no") == 0
    fields = col("fields")
    tick_position = array_position(
        transform(csv_fields(col("csv_text")), csv_value), TICK_HEADER
    )
    layouts = lines.filter(is_header).select(
        "recording_id", (tick_position - 1).cast("int").alias("tick_place")
    )
    tokenized = lookup_join(
        lines.filter(~is_header), layouts, ["recording_id"]
    ).withColumn("fields", csv_fields(col("csv_text")))
    field_indexes = {
        "user_id": 0,
        "gem_pack_id": 1,
        "price": 2,
        "tick": col("tick_place"),
    }
    raw = tokenized.select(
        *lines.columns,
        "tick_place",
        *(get(fields, i).alias(name) for name, i in field_indexes.items()),
    )
    status = (
        when(col("tick_place").isNull() | (col("tick_place") < 0), "no_time_column")
        .when(_is_invalid("user_id", _INTEGER_PATTERN), "bad_user")
        .when(_is_invalid("gem_pack_id", _INTEGER_PATTERN), "bad_pack")
        .when(_is_invalid("price", _OPTIONAL_PRICE_PATTERN), "bad_price")
        .when(_is_invalid("tick", _INTEGER_PATTERN), "bad_tick")
        .otherwise(OK)
    )
    validated = with_columns_no_pushdown(
        raw.withColumns({name: csv_value(col(name)) for name in field_indexes}),
        status=status,
    )
    dtypes = {
        "user_id": "int",
        "gem_pack_id": "int",
        "price": "double",
        "tick": "bigint",
    }
    typed_cols = (
        when(col("status") == OK, col(name).try_cast(dtype)).alias(name)
        for name, dtype in dtypes.items()
    )
    return validated.select(
        "recording_id", "line_no", "status", *typed_cols, "csv_text"
    )


def filter_valid_payments(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("status") == OK).drop("status", "csv_text")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_payments(
        decode_recordings(RECORDING_LINES.read_for_parsing(spark, data_dir))
    )


def _is_invalid(col_name: str, pattern: str) -> Column:
    return col(col_name).isNull() | ~col(col_name).rlike(pattern)


CHECKED_RECORDINGS_SQL = r"""
WITH split AS (
    SELECT recording_id, line_no, list_transform(
        regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
    FROM recording_lines),
texts AS (
    SELECT body.recording_id, body.line_no, list_position(head.fields, 'time') AS place,
           body.fields[1] AS user_text, body.fields[2] AS pack_text, body.fields[3] AS price_text,
           body.fields[place] AS tick_text
    FROM split body LEFT JOIN split head ON head.recording_id = body.recording_id AND head.line_no = 0
    WHERE body.line_no <> 0)
SELECT recording_id, line_no, CASE
           WHEN place IS NULL THEN 'no_time_column'
           WHEN regexp_full_match(user_text, '[0-9]{1,9}') IS NOT TRUE THEN 'bad_user'
           WHEN regexp_full_match(pack_text, '[0-9]{1,9}') IS NOT TRUE THEN 'bad_pack'
           WHEN regexp_full_match(price_text, '(-?[0-9]+([.][0-9]+)?)?') IS NOT TRUE THEN 'bad_price'
           WHEN regexp_full_match(tick_text, '[0-9]{1,9}') IS NOT TRUE THEN 'bad_tick'
           ELSE 'ok' END AS status,
       if(status = 'ok', try_cast(user_text AS INTEGER), NULL) AS user_id,
       if(status = 'ok', try_cast(pack_text AS INTEGER), NULL) AS gem_pack_id,
       if(status = 'ok', try_cast(price_text AS DOUBLE), NULL) AS price,
       if(status = 'ok', try_cast(tick_text AS BIGINT), NULL) AS tick
FROM texts
"""

PAYMENTS_SQL = f"SELECT * FROM ({CHECKED_RECORDINGS_SQL}) WHERE status = 'ok'"
