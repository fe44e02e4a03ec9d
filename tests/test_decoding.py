"""Test the JSON and CSV decoders against Python's standard library parsers on deliberately corrupted lines."""

import csv
import json
import math
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, transform, unix_micros

from gemtally.functions.csv_text import csv_fields, csv_value
from gemtally.functions.json_text import explode_json_members, json_layout
from gemtally.sources.tables import WIRE_LINES
from gemtally.sources.wire import (
    decode_lines,
    encode_record,
    inspect_lines,
    typed_ads,
    typed_purchases,
)
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.building import ad_line, make_df, purchase_line
from tests.comparing import collect_sorted_tuples

INVALID_JSON = object()
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

# Synthetic payloads crafted to bypass validation in a parser that wraps each line in a larger JSON document.
TRICKY_PAYLOADS = [
    ad_line(1, 1, 1) + ',{"end":null}',
    ad_line(1, 1, 1) + ',{"end":null}]}',
    ad_line(1, 1, 1) + '],"pair":[' + ad_line(2, 2, 2),
    ad_line(1, 1, 1) + "\n",
    ad_line(1, 1, 1) + "\x00",
    "﻿" + ad_line(1, 1, 1),
    '1,"end"',
    ad_line("01", 1, 1),
    ad_line("-0", "1E0", 1),
    ad_line(1, 1, "1e400"),
    ad_line(1, 1, "9999999999.9"),
    ad_line(1, 1, "-1e10"),
    purchase_line(1, 1, "1e400", 1),
    purchase_line(1, 1, "-Infinity", 1),
    purchase_line(1, 1, "1" * 400, 1),
    purchase_line(1, 1, "true", 1),
    purchase_line(1, 1, '"null"', 1),
    '{"time": 1e400, "gemPackID": 1e0, "userID": 1}',
    '{"time": 1, "gemPackID": 1, "userID": 1, "price": 1e400}',
    '{"user\\u0049D": 4, "gemPackID": 1, "time": 1, "": 0, " time": "x"}',
    '{"userID": 1, "gemPackID": 1, "time": 1, "price": 2, "price": null}',
    '{"userID": 1, "gemPackID": 1, "time": 1, "note": "tab\there"}',
    '{"userID": 1, "gemPackID": 1, "time": 1, "note": "\\x41"}',
    '{"userID": 1, "gemPackID": 1, "time": 1, "note": [1,]}',
    '{"userID": 1, "gemPackID": 1, "time": 1,}',
    "{'userID': 1, 'gemPackID': 1, 'time': 1}",
    '{"userID": 1, "gemPackID": 1, "time": 1, "note": "' + "long 7 \\n" * 20_000 + '"}',
]


def mutate_text(text, rng):
    for _ in range(rng.choice([1, 1, 2])):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", *'{}[]":,.-+eE019 \\/'])
            + text[pos + rng.choice([0, 1]) :]
        )
    return text


@pytest.fixture(scope="module")
def payloads():
    rng = Random(3)
    seed_payloads = [
        purchase_line(12, 3, 4.5, 1742342400.25),
        ad_line(7, 0, 5),
        *EDGE_CASE_PAYLOADS[-3:],
        '[1, "a"]',
        '"a"',
    ]
    return (
        EDGE_CASE_PAYLOADS
        + TRICKY_PAYLOADS
        + [mutate_text(rng.choice(seed_payloads), rng) for _ in range(4_000)]
    )


def wire(spark, payloads):
    return make_df(
        spark,
        WIRE_LINES.schema,
        [(line_id, 1, 1_999, text) for line_id, text in enumerate(payloads)],
    )


def parsed(text):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return INVALID_JSON


def as_int(value):
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def as_number(value):
    number = float(str(value)) if type(value) in (int, float) else math.nan
    return number if math.isfinite(number) else None


def extract_fields(record):
    ids = [as_int(record.get(key)) for key in ("userID", "gemPackID")]
    return *ids, as_number(record.get("price")), as_number(record.get("time"))


def expected_rejection_reason(text):
    record = parsed(text)
    if record is INVALID_JSON:
        return "malformed" if (text or "").strip(" \t\r\n") else "empty"
    if not isinstance(record, dict):
        return "not_object"
    user_id, pack_id, price, event_s = extract_fields(record)
    violations = {
        "bad_user": user_id is None,
        "bad_pack": pack_id is None,
        "bad_time": event_s is None or abs(event_s) >= 1e10,
        "bad_price": price is None and record.get("price") is not None,
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )


def test_reports_first_applicable_rejection_reason(spark, payloads):
    actual = collect_sorted_tuples(
        decode_lines(wire(spark, payloads)), "line_id", "rejected.reason"
    )
    assert len(actual) == len(payloads)
    assert [
        (payloads[line_id], reason)
        for line_id, reason in actual
        if reason != expected_rejection_reason(payloads[line_id])
    ] == []


def test_inspect_lines_extracts_parseable_fields(spark, payloads):
    columns = [
        "line_id",
        "json_kind",
        "user_id",
        "gem_pack_id",
        "price",
        "event_s",
        "has_price",
    ]
    for line_id, json_type, *values in collect_sorted_tuples(
        inspect_lines(wire(spark, payloads)), *columns
    ):
        value = parsed(payloads[line_id])
        record = value if isinstance(value, dict) else {}
        assert json_type == (
            None
            if value is INVALID_JSON
            else JSON_TYPE_NAMES.get(type(value), "number")
        ), payloads[line_id]
        assert values == [*extract_fields(record), "price" in record], payloads[line_id]


def test_json_layout_preserves_keys_and_value_types(spark, payloads):
    layouts_df = wire(spark, payloads).withColumn("layout", json_layout(col("payload")))
    actual = collect_sorted_tuples(
        explode_json_members(layouts_df, "layout"), "line_id", "key_name", "json_kind"
    )
    type_names = JSON_TYPE_NAMES | {int: "integer", float: "float"}
    objects = [
        (line_id, value)
        for line_id, value in enumerate(map(parsed, payloads))
        if isinstance(value, dict)
    ]
    assert actual == sorted(
        (line_id, key, type_names[type(field_value)])
        for line_id, record in objects
        for key, field_value in record.items()
    )


def test_strict_decoding_fails_even_if_the_bad_line_would_be_filtered_out(spark):
    lines_df = wire(spark, [purchase_line(1, 1, 1, 1), "[1]"])
    with pytest.raises(
        SparkRuntimeException, match="invalid line 1 of feed 1: not_object"
    ):
        typed_purchases(decode_lines(lines_df, strict=True)).count()


def test_typed_rows_truncate_timestamps_to_milliseconds(spark):
    decoded_df = decode_lines(
        wire(
            spark,
            [purchase_line(1, 2, "null", 1638360000.1239), ad_line(1, 2, -1.0019)],
        )
    )
    purchases_df = typed_purchases(decoded_df)
    ads_df = typed_ads(decoded_df)
    timestamps_df = purchases_df.select(
        "price", unix_micros("purchase_time"), unix_micros("process_time")
    )
    assert [tuple(row) for row in timestamps_df.collect()] == [
        (None, 1638360000_123_000, 1_000)
    ]
    assert ads_df.select(unix_micros("ad_time")).first()[0] == -1_001_000
    assert "price" not in ads_df.columns


def test_encode_decode_round_trip(spark):
    records = [
        ("ad", -(2**31), 0, None, -0.5),
        ("purchase", 1, 2**31 - 1, None, 1742342400.123456),
        ("purchase", 2, 3, 1e-7, 0.0),
    ]
    records_df = make_df(
        spark,
        "kind string, user_id int, gem_pack_id int, price double, event_s double",
        records,
    )
    lines_df = wire(
        spark, [payload for (payload,) in records_df.select(encode_record()).collect()]
    )
    assert collect_sorted_tuples(decode_lines(lines_df), *records_df.columns) == records


def test_csv_fields_follow_quoting_rules(spark):
    rng = Random(5)
    fields = [
        "",
        "1",
        " 2 ",
        "é",
        '""',
        '"a,b"',
        '"say ""hi"", then"',
        '""""',
        '","',
        'in"side',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(500)]
    values_col = transform(csv_fields(col("text")), csv_value)
    actual = (
        make_df(spark, "text string", zip(lines)).select("text", values_col).collect()
    )
    assert dict(actual) == dict(zip(lines, csv.reader(lines)))
