"""Test record recovery from invalid lines, using Python's JSON parser as the reference."""

import json
import math
import re
from random import Random

import pytest

from gemtally.plans.wire_quality import (
    WIRE_QUARANTINE_SQL,
    quarantine_repair_job,
    repair_lines,
)
from gemtally.sources.tables import WIRE_LINES
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.building import ad_line, make_df, purchase_line
from tests.comparing import fetch, collect_sorted_tuples

COLUMNS = ["line_id", "piece_no", "kind", "user_id", "gem_pack_id", "price", "event_s"]
# Synthetic lines, deliberately corrupted for these tests.
MALFORMED_LINES = [
    purchase_line('"1"', '"-2"', '"2.5e0"', '"1742342400250"'),
    purchase_line('" 1"', 1, 1, 1),
    purchase_line('"1 "', 1, 1, 1),
    purchase_line('"1.0"', 1, 1, 1),
    purchase_line('"01"', 1, 1, 1),
    purchase_line('"\\u0031"', 1, "null", -1e10),
    purchase_line(1, 1, '"null"', 1),
    purchase_line(1, 1, '""', 1),
    purchase_line(1, 1, '"1e999"', 1),
    ad_line(1, 1, 10**13),
    '{"note": "é🙂 }{ \\" \\\\", "userID": 1, "gemPackID": "1", "time": 1, "more": {"a": [{}]}}',
    "}",
    "{",
    ",",
]


def parse_json_objects(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    remaining, parsed = (payload or "").strip(" \t\r\n"), []
    try:
        while remaining:
            value, end = json.JSONDecoder(parse_constant=reject_constant).raw_decode(
                remaining
            )
            parsed, remaining = [*parsed, value], remaining[end:].lstrip(" \t\r\n")
    except ValueError:
        return []
    return parsed if all(isinstance(value, dict) for value in parsed) else []


def mended(record):
    def parse_numeric_field(key):
        value = record.get(key)
        is_quoted = isinstance(value, str) and re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?", value
        )
        return json.loads(value) if is_quoted else value

    user_id, pack_id, price, time = map(
        parse_numeric_field, ["userID", "gemPackID", "price", "time"]
    )
    if type(time) not in (int, float) or not all(
        type(x) is int and -(2**31) <= x < 2**31 for x in (user_id, pack_id)
    ):
        return None
    time = time / 1000 if abs(time) >= 1e10 else time
    if abs(time) < 1e10 and (
        price is None or type(price) in (int, float) and math.isfinite(price)
    ):
        return "purchase" if "price" in record else "ad", user_id, pack_id, price, time
    return None


def expected_records(lines):
    candidates = (
        (line_id, *piece)
        for line_id, payload in lines
        for piece in enumerate(map(mended, parse_json_objects(payload)), 1)
    )
    return sorted(
        (line_id, piece_no, *record)
        for line_id, piece_no, record in candidates
        if record
    )


@pytest.mark.parametrize("data_dir", ["awkward", "medium"], indirect=True)
def test_repair_job_matches_reference_parser(spark, data_dir):
    expected = expected_records(
        fetch(data_dir, f"SELECT line_id, payload FROM ({WIRE_QUARANTINE_SQL})")
    )
    assert (
        expected
        and collect_sorted_tuples(quarantine_repair_job(spark, data_dir), *COLUMNS)
        == expected
    )


def test_repairs_concatenated_json_and_quoted_numbers_once_and_quarantines_the_rest(
    spark, folder
):
    rng = Random(1)
    payloads = MALFORMED_LINES + EDGE_CASE_PAYLOADS[1:]
    concatenated = [
        rng.choice(["", "", " \r\n"]).join(rng.choices(payloads, k=rng.randint(2, 3)))
        for _ in range(300)
    ]
    lines = list(enumerate([None, *payloads, *concatenated]))
    rejected_df = make_df(
        spark,
        WIRE_LINES.schema,
        [(line_id, 1, 0, payload) for line_id, payload in lines],
    )
    repair_lines(rejected_df.filter("line_id < 100"), folder)
    assert collect_sorted_tuples(
        repair_lines(rejected_df, folder), *COLUMNS
    ) == expected_records(lines)
    unrecovered = [
        line
        for line in lines
        if not all(map(mended, parse_json_objects(line[1]) or [{}]))
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet((folder / "quarantine").uri), "line_id", "payload"
        )
        == unrecovered
    )
