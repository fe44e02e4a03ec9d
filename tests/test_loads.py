"""Tests that batch loads are idempotent, resumable and overwrite only the affected partitions."""

import json
import math
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds, when

from gemtally.functions.times import start_of_day
from gemtally.plans import (
    audiences,
    backfill,
    recordings,
    results,
    revenue,
    wire_quality,
)
from gemtally.session import session_settings
from gemtally.settings import get_core_count
from gemtally.sinks.merged_table import MergedTable
from gemtally.sources.recordings import PAYMENTS_SQL
from gemtally.sources.tables import (
    ADS,
    PURCHASES,
    RECORDING_LINES,
    RESULT_LINES,
    WIRE_LINES,
)
from gemtally.sources.text import read_numbered_lines
from gemtally.storage import SharedPath, Workspace, get_shared_root
from gemtally.streaming.replay import replay_into
from gemtally.streaming.run import StreamRun
from tests.building import HOUR, SECOND, ad_line, make_df, purchase_line
from tests.comparing import assert_matches_sql, fetch, collect_sorted_tuples


def wire(spark, *lines):
    """Build a wire lines DataFrame from (feed, ingest time, payload) tuples."""
    return make_df(
        spark,
        WIRE_LINES.schema,
        [(line_id, *line) for line_id, line in enumerate(lines)],
    )


def read_written_results(folder):
    files = Path((folder / "results").uri).glob("hour_folder=*/part-*")
    return {
        file.parent.name: [json.loads(line) for line in file.read_text().splitlines()]
        for file in files
    }


def test_backfill_overwrites_only_affected_hours(spark, folder):
    first_hour = (1, SECOND, purchase_line(1, 7, 2.5, 0.5))
    backfill.write_backfill_results(
        wire(spark, first_hour, (1, HOUR, purchase_line(1, 7, 1, 0)), (1, 0, "cut")),
        folder,
    )
    backfill.write_backfill_results(
        wire(spark, (1, HOUR, purchase_line(1, 8, "null", -5))), folder
    )
    assert read_written_results(folder) == {
        "hour_folder=1970-01-01--00": [
            {
                "gemPackID": 7,
                "price": 2.5,
                "end": 4,
                "event time latency": 3.5,
                "processing time latency": 3,
            }
        ],
        "hour_folder=1970-01-01--01": [
            {
                "gemPackID": 8,
                "price": 0,
                "end": 3604,
                "event time latency": 3604,
                "processing time latency": 4,
            }
        ],
    }
    assert collect_sorted_tuples(
        spark.read.parquet((folder / "quarantine").uri), "payload", "reason"
    ) == [("cut", "malformed")]


def test_backfill_clears_empty_hour_from_results_and_quarantine(spark, folder):
    lines = [
        (1, ingest_ts, payload)
        for ingest_ts in (0, HOUR)
        for payload in (purchase_line(1, 7, 1, 0), "cut")
    ]
    backfill.write_backfill_results(wire(spark, *lines), folder)
    backfill.write_backfill_results(wire(spark, (1, 0, ad_line(1, 7, 0))), folder)
    assert [
        line["end"] for lines in read_written_results(folder).values() for line in lines
    ] == [3604]
    assert collect_sorted_tuples(
        spark.read.parquet((folder / "quarantine").uri), "line_id"
    ) == [(3,)]


def test_strict_backfill_writes_nothing_on_invalid_line(spark, folder):
    with pytest.raises(Exception, match="invalid line 1 of feed 2: empty"):
        backfill.write_backfill_results(
            wire(spark, (1, 0, purchase_line(1, 1, 1, 1)), (2, 0, None)),
            folder,
            strict=True,
        )
    assert read_written_results(folder) == {}


def test_accepted_and_rejected_lines_reconcile_with_input(spark, awkward_dir, folder):
    lines_df = WIRE_LINES.read(spark, awkward_dir)
    result = wire_quality.quarantine_lines(lines_df, folder.uri)
    accepted = collect_sorted_tuples(result.accepted, "line_id")
    rejected = collect_sorted_tuples(result.rejected, "line_id")
    assert sorted(accepted + rejected) == collect_sorted_tuples(lines_df, "line_id")
    assert (result.accepted_count, result.rejected_count) == (
        len(accepted),
        len(rejected),
    )


def test_strict_load_stops_each_feed_at_first_invalid_line(spark, folder):
    valid = ad_line(1, 1, 1)
    wire_quality.load_until_first_invalid(
        wire(
            spark,
            (1, 5, valid),
            (1, 5, "{"),
            (1, 5, valid),
            (1, 4, valid),
            (2, 9, valid),
        ),
        folder,
    )
    assert collect_sorted_tuples(
        spark.read.parquet((folder / "records").uri), "line_id"
    ) == [(0,), (3,), (4,)]


def test_reloading_recording_overwrites_its_rows(spark, folder):
    def load(**files):
        rows = [
            (int(name[1:]), *line)
            for name, body in files.items()
            for line in enumerate(["u,p,price,time", *body])
        ]
        recordings.load_recordings(make_df(spark, RECORDING_LINES.schema, rows), folder)

    load(r1=["1,1,1,1", "bad", "2,2,2,2"], r2=["3,3,3,3", "bad"])
    load(r1=["4,4,4,4"])
    assert collect_sorted_tuples(
        recordings.read_stored_payments(folder), "recording_id", "user_id"
    ) == [(1, 4), (2, 3)]
    assert collect_sorted_tuples(recordings.read_quarantined_lines(folder)) == [
        (2, 2, "bad_user", "bad")
    ]


@pytest.mark.parametrize("data_dir", ["awkward", "medium"], indirect=True)
def test_replay_converts_payments_to_wire_lines_with_weighted_kinds(spark, data_dir):
    lines = collect_sorted_tuples(recordings.recording_replay_job(spark, data_dir))
    expected_sql = f"SELECT recording_id, line_no, tick, user_id, gem_pack_id, price FROM ({PAYMENTS_SQL}) ORDER BY 1, 2"
    assert [line[:6] for line in lines] == fetch(data_dir, expected_sql)
    kinds_by_group = {}
    for recording_id, _, tick, user_id, pack_id, price, kind, payload in lines:
        price_field = {"price": price} if kind == "purchase" else {}
        assert json.loads(payload) == {
            "userID": user_id,
            "gemPackID": pack_id,
            "time": tick,
            **price_field,
        }
        for group in (recording_id, "all"):
            kinds_by_group.setdefault(group, []).append(kind)
    for kinds in kinds_by_group.values():
        assert kinds.count("purchase") == pytest.approx(
            0.8 * len(kinds), abs=2.5 * math.sqrt(len(kinds)) + 1
        )


def test_replay_is_deterministic_and_streams_in_tick_order(spark, awkward_dir, folder):
    lines_df = RECORDING_LINES.read(spark, awkward_dir)
    ticks = []
    first_result = collect_sorted_tuples(
        recordings.write_replay(lines_df.repartition(3), folder, start_s=1_000)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_tuples(
                recordings.write_replay(lines_df, folder, start_s=1_000)
            )
            == first_result
        )

    def collect_ticks(stream_df, run):
        seconds_df = stream_df.select(unix_seconds("ingest_ts"))
        run.execute(
            seconds_df,
            lambda batch_df, _: ticks.extend(
                sorted(second for (second,) in batch_df.collect())
            ),
        )

    run = StreamRun(folder / "reader")
    replay_into(run, folder.uri, [WIRE_LINES], collect_ticks)
    assert run.finished_batches() > 2
    assert (
        ticks == sorted(ticks) and len(ticks) == len(first_result) and ticks[0] >= 1_000
    )


def test_rerunning_replay_preserves_other_recordings_and_unique_line_ids(spark, folder):
    def replay(ticks_by_id):
        lines_by_id = {
            recording_id: [
                "u,p,price,time",
                *(f"1,1,1,{tick}" for tick in ticks_by_id[recording_id]),
            ]
            for recording_id in ticks_by_id
        }
        rows = [
            (recording_id, *line)
            for recording_id, lines in lines_by_id.items()
            for line in enumerate(lines)
        ]
        return recordings.write_replay(
            make_df(spark, RECORDING_LINES.schema, rows), folder
        )

    replay({1: [0, 4_000], 2: [0, 4_000], -1: [0], 2**62: [0]})
    replayed_df = replay({1: [5]})
    assert collect_sorted_tuples(replayed_df, "recording_id", "tick") == [
        (-1, 0),
        (1, 5),
        (2, 0),
        (2, 4_000),
        (2**62, 0),
    ]
    assert (
        len(set(collect_sorted_tuples(WIRE_LINES.read(spark, folder.uri), "line_id")))
        == 5
    )


@pytest.mark.parametrize("weights", [(0.8, 0.3), (1.5, -0.5), (math.nan, 0.5)])
def test_replay_rejects_invalid_probability_weights(
    spark, awkward_dir, folder, weights
):
    with pytest.raises(ValueError, match="add up to 1"):
        recordings.write_replay(
            RECORDING_LINES.read(spark, awkward_dir), folder, *weights
        )
    assert not folder.exists()


def test_archive_results_is_idempotent(spark, awkward_dir, folder):
    lines_df = RESULT_LINES.read(spark, awkward_dir)
    results.archive_results(
        lines_df.filter(col("file_name").endswith("0.json")), folder
    )
    results.archive_results(lines_df, folder)
    archive_df = results.archive_results(lines_df, folder)
    assert_matches_sql(archive_df, results.RESULT_ARCHIVE_JOB_SQL, awkward_dir)
    assert (
        archive_df.count() + spark.read.parquet((folder / "quarantine").uri).count()
        == lines_df.distinct().count()
    )
    assert len(archive_df.inputFiles()) <= 3


def test_rollup_overwrites_only_affected_days(spark, awkward_dir, folder):
    purchases_df = PURCHASES.read(spark, awkward_dir)
    is_recent = col("process_time") >= start_of_day(date(2025, 3, 5))
    wrong_price = when(is_recent, 1_000.0).otherwise(col("price"))
    revenue.store_rollup(purchases_df.withColumn("price", wrong_price), folder.uri)
    corrected_df = revenue.store_rollup(purchases_df.filter(is_recent), folder.uri)
    assert_matches_sql(
        corrected_df.drop("day"), revenue.REVENUE_ROLLUP_SQL, awkward_dir
    )
    assert (folder / "grain=hour" / "day=2025-03-05").exists()


def test_rolling_reach_from_incremental_summaries_matches_single_pass(
    spark, awkward_dir, folder
):
    ads_df = ADS.read(spark, awkward_dir)
    is_recent = col("process_time") >= start_of_day(date(2025, 3, 5))
    audiences.store_daily_reach(ads_df.filter(~is_recent), folder.uri)
    summaries_df = audiences.store_daily_reach(ads_df.filter(is_recent), folder.uri)
    single_pass_df = audiences.approx_rolling_ad_reach(spark, awkward_dir)
    assert collect_sorted_tuples(
        audiences.rolling_reach(summaries_df, days=7)
    ) == collect_sorted_tuples(single_pass_df)


def test_daily_loads_resume_after_crash_and_merge_exactly_once(
    spark, awkward_dir, folder
):
    purchases_df = PURCHASES.read(spark, awkward_dir)
    write_text = SharedPath.write_text
    commits = []

    def fail_on_second_commit(path, text):
        commits.append(path)
        if len(commits) == 2:
            raise OSError("simulated crash")
        write_text(path, text)

    with patch.object(SharedPath, "write_text", fail_on_second_commit), pytest.raises(
        OSError
    ):
        revenue.merge_loads(purchases_df, folder, loads_per_merge=5)
    days = fetch(
        awkward_dir,
        "SELECT DISTINCT process_time::DATE FROM purchases WHERE gem_pack_id NOT NULL ORDER BY 1",
    )
    assert revenue.merge_loads(purchases_df, folder, loads_per_merge=5) == [
        day for (day,) in days[5:]
    ]
    assert revenue.merge_loads(purchases_df, folder) == []
    assert_matches_sql(
        revenue.hourly_revenue(folder), revenue.REVENUE_LATE_UPSERT_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    "second_load", [[0, 1], [1]], ids=["the whole day", "the rest of the day"]
)
def test_merging_partial_day_loads_matches_single_pass(spark, folder, second_load):
    day_rows = [(1, 1, 7, 1.0, 0, HOUR), (2, 1, 7, 10.0, 0, 20 * HOUR)]
    for row_indices in ([0], second_load, second_load):
        revenue.merge_loads(
            make_df(
                spark, PURCHASES.schema, [day_rows[index] for index in row_indices]
            ),
            folder,
        )
    merged = collect_sorted_tuples(
        revenue.hourly_revenue(folder), "purchases", "revenue", "loads", "first_revenue"
    )
    assert merged == [(2, 11.0, 1, 11.0)]


def test_workspace_deletes_tables_on_replace_and_on_exit(spark):
    def all_exist(files):
        return all(SharedPath(spark, file).exists() for file in files)

    with Workspace(spark, "test") as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.replace(first_df, first_df.filter("id > 0"))
        assert not all_exist(first_df.inputFiles()) and second_df.count() == 2
    assert not all_exist(second_df.inputFiles())


def make_counter_table(folder):
    return MergedTable(folder, "key bigint, total bigint", part=col("key") % 2)


def add(spark, table, version, key, amount):
    def sum_by_key(df):
        return (
            df.groupBy("key")
            .agg(F.sum("total").alias("total"))
            .filter(col("total") != 0)
        )

    table.merge(
        make_df(spark, "key bigint, total bigint", [(key, amount)]), version, sum_by_key
    )


def test_merge_rewrites_only_affected_partitions(spark, folder):
    table = make_counter_table(folder)
    for version, change in enumerate([(0, 1), (1, 1), (1, 2), (1, -3), (3, 4)]):
        add(spark, table, version, *change)
    add(spark, table, 4, 3, 4)
    assert collect_sorted_tuples(table.read()) == [(0, 1), (3, 4)]
    assert [partition.parent.name for partition in folder.glob("version=*/part=*")] == [
        "version=0",
        "version=4",
    ]


def test_merge_preserves_files_from_previous_runs(spark, folder):
    add(spark, make_counter_table(folder), 0, 0, 1)
    reopened = make_counter_table(folder)
    for version in (1, 2, 3):
        add(spark, reopened, version, 0, 1)
    assert collect_sorted_tuples(reopened.read()) == [(0, 4)]
    assert [version.name for version in folder.glob("version=*")] == [
        "version=0",
        "version=2",
        "version=3",
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text(
        "".join(f"line {line_no}\n" for line_no in range(500))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines = collect_sorted_tuples(
            read_numbered_lines(spark, str(tmp_path)), "line_no", "text"
        )
    assert lines == [(line_no, f"line {line_no}") for line_no in range(500)]


def test_shared_root_requires_checkpoint_dir_on_cluster(spark):
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.multiple(
            spark.sparkContext, master="yarn", getCheckpointDir=lambda: None
        ),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        get_shared_root(spark)


def test_core_count_uses_shuffle_partitions_with_dynamic_allocation(spark):
    settings = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.sql.shuffle.partitions": "800",
    }
    assert get_core_count(spark) == spark.sparkContext.defaultParallelism
    with patch.object(spark.conf, "get", settings.get):
        assert get_core_count(spark) == 800
