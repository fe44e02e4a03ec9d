"""Small synthetic test tables with a high density of edge cases.

One hot key accounts for a third of each table. Timestamps include ties, exact window and range boundaries,
microsecond offsets and dates before 1970. Values include nulls, non-finite and negative numbers, and type limits.
"""

import json
from random import Random

from gemtally.sources import tables
from tests.building import DAY, HOUR, MINUTE, SECOND, ad_line, purchase_line

MARCH_3 = 1_740_960_000 * SECOND
NAN, INFINITY = float("nan"), float("inf")

_BASE_TIMESTAMPS = [
    -2 * DAY,
    -4 * SECOND,
    *(MARCH_3 + hours * HOUR for hours in (0, 1, 23, 24, 49, 96, 120, 200, 216)),
]
_BOUNDARIES = [0, 4 * SECOND, MINUTE, 10 * MINUTE, 30 * MINUTE, HOUR, DAY]
_LAGS = [0, 0, 0, SECOND, MINUTE, 64 * SECOND, 2 * DAY, -5 * SECOND]
_USERS = [None, -(2**63), 2**63 - 1, 0, *range(2, 22)]
_PACKS = [None, -70, 0, 1, 2, 3, 63, 64, 200]
_PRICES = [None, NAN, INFINITY, -INFINITY, -0.0, 0.0, -2.5, 1.0, 1.0, 3.5, 3.5, 12.25]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "not json",
    '{"userID": 1, "gemPackID": 1, "price": 2.0',
    ad_line(1, 1, 1) + ad_line(1, 1, 2),
    ad_line(1, 1, 1) + " trailing",
    "[1, 2]",
    '"text"',
    "12.5",
    "true",
    "null",
    "{}",
    purchase_line(1, 1, "NaN", 1),
    purchase_line(1, 1, "null", 1),
    purchase_line(1, 1, '"2.5"', 1),
    purchase_line(1, 1, "25e-1", -1.0015),
    purchase_line(2**31, 1, 1, 1),
    purchase_line(-(2**31), 2**31 - 1, 0, 0),
    purchase_line("1.0", 1, 1, 1),
    purchase_line(1, '"1"', 1, 1),
    ad_line(1, 1, 1742342400250),
    '{"userID": 1, "gemPackID": 1}',
    '{"userID": "x", "userID": 3, "gemPackID": 1, "price": 1, "price": 9, "time": 1}',
    ' { "time" :5,"gemPackID":1,\t"userID":1 } ',
    '{"userID": 1, "gemPackID": 1, "Price": 2, "time": 1, "more": {"price": [1, null]}, "größe": "\\"é\\\\"}',
]


def generate_edge_case_tables() -> dict[tables.Table, list[tuple]]:
    rng = Random(7)
    return {
        tables.PURCHASES: _generate_purchases(rng),
        tables.ADS: _with_random_ids(
            rng,
            [
                (*_random_user_and_pack(rng), *_random_timestamps(rng))
                for _ in range(420)
            ],
        ),
        tables.GEM_PACKS: [
            (pack, 1.0 + abs(pack) % 2 * 2.5)
            for pack in (-70, 0, 1, 2, 3, 5, 6, 63, 64)
        ],
        tables.WIRE_LINES: _generate_wire_lines(rng),
        tables.FEEDS: [
            (1, 10, 4, 100, 0.5, 0.5),
            (2, None, None, None, None, None),
            (3, 0, -1, 0, 0.9, 0.2),
            (4, 2**31 - 1, 2**31 - 2, -5, 1.0, 0.0),
            (5, 3, 1, 7, NAN, 0.5),
            (9, 1, 1, 1, 0.25, 0.75),
        ],
        tables.RECORDING_LINES: _generate_recording_lines(rng),
        tables.BENCH_RUNS: [
            (
                run_id,
                rng.choice([None, "join"]),
                1 + run_id % 3,
                None if run_id == 5 else 2 + run_id % 2,
                100 * 2 ** (run_id // 6),
                0,
            )
            for run_id in range(1, 13)
        ],
        tables.RESULT_LINES: _generate_result_lines(rng),
        tables.JOIN_CHANGES: _generate_join_changes(rng),
    }


def _with_random_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(rng.sample(range(-50, 5_000), len(rows)), rows)
    ]


def _random_user_and_pack(rng: Random) -> tuple:
    return (1, 1) if rng.random() < 1 / 3 else (rng.choice(_USERS), rng.choice(_PACKS))


def _random_timestamps(rng: Random) -> tuple[int, int]:
    arrival_us = (
        rng.choice(_BASE_TIMESTAMPS)
        + rng.choice(_BOUNDARIES)
        + rng.choice([0, 0, 0, -1, 1, 1_500, 7 * SECOND])
    )
    return arrival_us - rng.choice(_LAGS), arrival_us


def _generate_purchases(rng: Random) -> list[tuple]:
    rows = [
        (*_random_user_and_pack(rng), rng.choice(_PRICES), *_random_timestamps(rng))
        for _ in range(360)
    ]
    retry_delays = [0, 0, 1, SECOND, HOUR + SECOND, 2 * HOUR + SECOND + 1]
    duplicates = [
        (*row[:4], row[4] + rng.choice([0, HOUR, HOUR + 1]))
        for row in rng.sample(rows, 30)
    ]
    client_retries = [
        (None, 2, NAN, MARCH_3, MARCH_3 + rng.choice(retry_delays)) for _ in range(50)
    ]
    burst = [
        (3, 2, rng.choice(_PRICES), MARCH_3, MARCH_3 + rng.randrange(3) * 30 * SECOND)
        for _ in range(50)
    ]
    return _with_random_ids(rng, rows + duplicates + client_retries + burst)


def _generate_wire_lines(rng: Random) -> list[tuple]:
    def make_wire_line(payload_fn) -> tuple:
        offset_s = rng.choice([0, 0, 0, 4, 8, 13, 14, 20, HOUR // SECOND - 4])
        arrival_us = (
            rng.choice([-8 * SECOND, MARCH_3])
            + offset_s * SECOND
            + rng.choice([0, 0, -1, 1, 1_500, 999_999])
        )
        return (
            rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
            arrival_us,
            payload_fn(arrival_us / SECOND),
        )

    def make_payload(arrival_s: float) -> str:
        user, pack = (
            (1, 1) if rng.random() < 1 / 3 else (rng.randrange(25), rng.randrange(4))
        )
        event_time = arrival_s - rng.choice([0, 0.25, 4, 30, -6])
        return (
            purchase_line(user, pack, pack + 0.5, event_time)
            if rng.random() < 0.6
            else ad_line(user, pack, event_time)
        )

    rows = [make_wire_line(make_payload) for _ in range(360)]
    edge_cases = [
        (rng.choice([2, 3]), *make_wire_line(lambda _: payload)[1:])
        for payload in EDGE_CASE_PAYLOADS
    ]
    return _with_random_ids(rng, rows + edge_cases + rng.sample(rows + edge_cases, 40))


def _generate_recording_lines(rng: Random) -> list[tuple]:
    # Synthetic payments; some are deliberately malformed.
    edge_cases = [
        None,
        "",
        "1,2",
        "1,2,3.5",
        " 1,2,3,4",
        "1,x,3,4",
        "1,2,1e3,4",
        "1,2,3,-4",
        "1234567890,2,3,4",
    ]
    edge_cases.append('"1","02",,"4"')
    layouts = {
        1: ("card,product,amount,time", "{},{},{},{}", 120),
        2: (
            'u,p,"price, net",memo,"time",time',
            '{},{},{},"a ""quoted"", memo",{},x',
            50,
        ),
        3: ("u,p,price,Time", "{},{},{},{}", 10),
        4: ("time,p,price", "{},{},{}", 30),
        5: (None, "{},{},{},{}", 5),
    }
    rows = [(6, 1, "1,2,3,4")]
    for recording_id, (header, template, num_rows) in layouts.items():
        ticks, prices = [2, 2, 2, 3, 4, 9, 40, 41], ["", "-1.25", "3", "0.50"]
        body = [
            template.format(
                rng.randrange(30),
                rng.randrange(3),
                rng.choice(prices),
                rng.choice([*ticks, i]),
            )
            for i in range(num_rows)
        ]
        rows += [
            (recording_id, line_no, text)
            for line_no, text in enumerate([header, *body, *edge_cases, header])
        ]
    return rows


def _generate_result_lines(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(1, 14):
        payloads = []
        for i in range(150 if run_id == 1 else rng.choice([1, 20, 30])):
            latency = (
                rng.choice([-0.5, 1.0, 1.0, 4.0, 4.5, 9.0])
                if run_id % 3
                else 0.5 + i * (run_id % 2)
            )
            result = {
                "gemPackID": rng.choice([0, 0, 1]),
                "price": rng.choice([0, 2.5]),
                "end": 1.74e9 + i // 2 * 3.5,
                "event time latency": latency,
                "processing time latency": rng.choice(
                    [-1.0, 0.0, 0.5, 0.5, 3e10, run_id / 4]
                ),
            }
            payloads.append(json.dumps(result))
        # Deliberately corrupted lines.
        first = payloads[0]
        payloads += [
            None,
            "",
            first[:-9],
            first.replace("price", "Price"),
            first[:-1] + ', "end": "x"}',
        ]
        rows += [
            (run_id, f"hour/data-{index % 2}.json", index // 2, text)
            for index, text in enumerate(payloads)
        ]
    return rows + rng.sample(rows, 60)


def _generate_join_changes(rng: Random) -> list[tuple]:
    joined = [
        (
            *_random_user_and_pack(rng),
            *_random_timestamps(rng),
            *rng.choice([(None, None), _random_timestamps(rng)]),
        )
        for _ in range(40)
    ]
    row_kinds = ["+I", "+I", "+I", "-D", "-D", None, "+i", "+I "]
    rows = [
        (
            rng.choice([1, 1, 2, 3]),
            seq_no,
            rng.choice(row_kinds),
            *rng.choice([joined[0], *rng.sample(joined, 2)]),
        )
        for seq_no in range(300)
    ]
    return rows + rng.sample(rows, 60)
