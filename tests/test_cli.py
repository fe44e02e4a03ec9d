"""Test the CLI end to end, from argument parsing to file and console output."""

import shlex

import pytest

from gemtally import catalog, cli
from gemtally.sources.tables import PURCHASES, WIRE_LINES
from gemtally.streaming.run import StreamRun
from gemtally.streaming.users import user_totals
from tests.building import SECOND, ad_line, purchase_line, write_table
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def gemtally(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command):
        cli.main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def lines_dir(tmp_path):
    lines = [
        (0, purchase_line(1, 7, 2.5, 0)),
        (5, ad_line(1, 7, 5)),
        (6, purchase_line(2, 7, 1, 6)),
        (6, "[1]"),
    ]
    rows = [
        (line_id, 1, arrival_s * SECOND, payload)
        for line_id, (arrival_s, payload) in enumerate(lines)
    ]
    write_table(tmp_path / "in", WIRE_LINES, rows)
    return tmp_path / "in"


def stored(output_dir, subdir, *columns):
    return collect_sorted_tuples(
        output_dir.spark.read.parquet((output_dir / subdir).uri), *columns
    )


def test_defaults_to_aggregation_and_results_can_be_archived(
    gemtally, lines_dir, folder
):
    gemtally(f"--source {lines_dir} --output {folder.uri}")
    gemtally(
        f"archive-results --source {folder.uri}/results --run-id 3 --output {folder.uri}/archive"
    )
    assert stored(folder, "archive/results", "run_id", "gem_pack_id", "revenue") == [
        (3, 7, 1.0),
        (3, 7, 2.5),
    ]
    assert stored(folder, "quarantine", "reason") == [("not_object",)]


def test_aggregation_accepts_window_size_and_offset(gemtally, lines_dir, folder):
    gemtally(
        f"run --source {lines_dir} --output {folder.uri} --replay --window-seconds 7 --offset-seconds -8"
    )
    totals_df = folder.spark.read.parquet((folder / "totals").uri)
    assert collect_sorted_tuples(
        totals_df.selectExpr("unix_seconds(window_start) AS at", "revenue")
    ) == [(-1, 2.5), (6, 1.0)]


def test_join_mode_prints_schemas_and_changelog(gemtally, lines_dir):
    stdout = gemtally(f"--mode join --source {lines_dir}")
    assert (
        "|-- purchase_time: timestamp" in stdout and "|-- ad_time: timestamp" in stdout
    )
    assert (stdout.count("+I|"), stdout.count("-D|")) == (3, 1)


def test_console_prints_all_rows_untruncated_unless_limited(gemtally, tmp_path):
    # Synthetic lines that are deliberately invalid.
    payloads = [f"{'x' * 300} line {i}." for i in range(45)]
    write_table(
        tmp_path, WIRE_LINES, [(i, i, 0, payload) for i, payload in enumerate(payloads)]
    )
    for command in ("--mode records", "report wire_quarantine"):
        stdout = gemtally(f"{command} --source {tmp_path}")
        assert all(payload in stdout for payload in payloads)
    assert (
        gemtally(f"--mode records --source {tmp_path} --console 3").count(" line ") == 3
    )
    assert (
        len(
            gemtally(
                f"strict-load --source {tmp_path} --output {tmp_path}/loaded"
            ).splitlines()
        )
        == 1 + 45
    )


def test_stream_sql_command_queries_streams(gemtally, lines_dir):
    query = "SELECT price, ad_id FROM purchases LEFT JOIN ads USING (user_id, gem_pack_id, window_start)"
    stdout = gemtally(f"stream-sql '{query}' --source {lines_dir} --window-seconds 10")
    assert "|2.5|1|" in stdout and "|1.0|NULL|" in stdout


def test_unknown_mode_passes_records_through(gemtally, lines_dir, folder):
    gemtally(f"--mode whatever --source {lines_dir} --output {folder.uri} --strict")
    assert stored(folder, "records", "json_kind") == [
        ("array",),
        ("object",),
        ("object",),
        ("object",),
    ]


@pytest.mark.parametrize(
    ("command", "size", "ad"),
    [("window-join", 4, None), ("window-join", 10, 1), ("all-modes", 10, 1)],
)
def test_window_join_accepts_window_size(
    gemtally, lines_dir, folder, command, size, ad
):
    gemtally(
        f"{command} --source {lines_dir} --output {folder.uri} --replay --window-seconds {size}"
    )
    assert stored(folder, "joined", "purchase_id", "ad_id") == [(0, ad), (2, None)]


def test_text_files_are_ingested_and_split_into_catalog_tables(
    gemtally, spark, tmp_path, folder
):
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "lines.txt").write_text(
        f"{purchase_line(1, 7, 2.5, 0)}\n{ad_line(2, 7, 0)}\n"
    )
    gemtally(
        f"typed-tables --source text:{tmp_path}/sent --output {folder.uri} --database default"
    )
    assert collect_sorted_tuples(
        spark.sql("SELECT user_id, price FROM default.typed_purchases")
    ) == [(1, 2.5)]
    assert collect_sorted_tuples(
        spark.sql("SELECT user_id FROM default.typed_ads")
    ) == [(2,)]

    for _ in range(2):
        gemtally(
            f"ingest --source text:{tmp_path}/sent --output {folder.uri}/again --feed-id 5"
        )
    assert stored(folder, "again/wire_lines.parquet", "line_id", "feed_id") == [
        (0, 5),
        (1, 5),
    ]


def test_csv_recordings_can_be_replayed_and_backfilled(gemtally, tmp_path, folder):
    (tmp_path / "csv").mkdir()
    # Synthetic payment data.
    (tmp_path / "csv" / "12.csv").write_text(
        "card,pack,amount,time\n1,7,2.50,0\n2,7,1.00,3\nbad\n"
    )
    common_args = f"--csv --source {tmp_path}/csv --output {folder.uri}"
    with pytest.raises(SystemExit, match="add up to 1"):
        gemtally(f"replay-recordings {common_args} --p-purchase 0.9")
    gemtally(f"replay-recordings {common_args} --p-purchase 1 --p-ad 0 --start 400")
    gemtally(f"backfill --source {folder.uri} --output {folder.uri}/backfill")
    result_df = folder.spark.read.json(f"{folder.uri}/backfill/results")
    assert collect_sorted_tuples(result_df, "gemPackID", "price", "end") == [
        (7, 3.5, 404.0)
    ]


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("stream sessions --replay", "sessions/batch_id=1"),
        ("load-test --rate 50 --budget 40 --window-seconds 1", "firings"),
        ("quarantine", "_SUCCESS"),
        ("repair", "records"),
        ("stream clock-firing --set wait_s=2.5", "firings"),
        ("strict-load", "report"),
        ("load-recordings", "recordings/table=payments/recording_id=1"),
        ("recording-revenue", "totals"),
        ("merge-loads --before 2025-03-05", "version=0"),
        ("daily-reach", "ad_day=2025-03-03"),
        ("sample-users --share 0.5", "ads.parquet"),
        ("report join_hot_keys --format csv", "_SUCCESS"),
    ],
)
def test_command_writes_its_output(gemtally, awkward_dir, folder, command, written):
    gemtally(f"{command} --source {awkward_dir} --output {folder.uri}")
    assert (folder / written).exists()


def test_backfill_selects_full_hours_by_window_end(gemtally, tmp_path, folder):
    arrival_times = [3_595, 3_596, 3_600, 7_195, 7_196]
    write_table(
        tmp_path,
        WIRE_LINES,
        [
            (arrival_s, 1, arrival_s * SECOND, purchase_line(1, 7, 1, 0))
            for arrival_s in arrival_times
        ],
    )
    gemtally(
        f"backfill --source {tmp_path} --output {folder.uri} --since 1970-01-01T01 --before 1970-01-01T02"
    )
    result_df = folder.spark.read.json(f"{folder.uri}/results/hour_folder=*/*.json")
    assert collect_sorted_tuples(result_df, "end") == [(3_600,), (3_604,), (7_196,)]


def test_merged_table_can_be_exported(gemtally, awkward_dir, folder):
    gemtally(
        f"stream user-totals --source {awkward_dir} --output {folder.uri} --until caught-up"
    )
    gemtally(f"export user-totals --source {folder.uri} --output {folder.uri}/copy")
    assert stored(folder, "copy", "user_id", "revenue") == collect_sorted_tuples(
        user_totals(StreamRun(folder)), "user_id", "revenue"
    )


def test_rerun_on_landed_data_closes_final_windows(gemtally, tmp_path, folder):
    (tmp_path / "sent").mkdir()
    (tmp_path / "sent" / "lines.txt").write_text(purchase_line(1, 7, 2.5, 0))
    gemtally(f"--source text:{tmp_path}/sent --output {folder.uri} --until caught-up")
    assert stored(folder, "totals") == []
    gemtally(f"--source {folder.uri}/landed --output {folder.uri}")
    assert stored(folder, "totals", "gem_pack_id", "revenue") == [(7, 2.5)]


@pytest.mark.parametrize("change", ["--mode join", "--window-seconds 5", "--replay"])
def test_output_dir_cannot_be_reused_by_different_job(
    gemtally, lines_dir, folder, change
):
    command = (
        f"--mode records --source {lines_dir} --output {folder.uri} --until caught-up"
    )
    gemtally(command)
    with pytest.raises(SystemExit, match="belongs to the job"):
        gemtally(f"{command} {change}")


def test_streaming_job_accepts_setting_overrides(gemtally, tmp_path, folder):
    write_table(tmp_path, PURCHASES, [(i, 1, 1, 1.0, 0, i * SECOND) for i in range(3)])
    assert "'count': 5" in gemtally("list burst-alerts")
    gemtally(
        f"stream burst-alerts --source {tmp_path} --output {folder.uri} --replay --set count=3"
    )
    assert stored(folder, "alerts", "purchase_id") == [(2,)]


def test_rollup_writes_only_partitions_in_date_range(gemtally, awkward_dir, folder):
    gemtally(
        f"rollup --source {awkward_dir} --output {folder.uri} --since 2025-03-04 --before 2025-03-05"
    )
    assert [partition.name for partition in folder.glob("grain=day/day=*")] == [
        "day=2025-03-04"
    ]


def test_sql_command_queries_registered_tables(gemtally, awkward_dir):
    assert "|420" in gemtally(
        f"sql 'SELECT count(window_time) FROM windowed_ads' --source {awkward_dir}"
    )


def test_every_report_and_job_is_listed_with_a_description(gemtally):
    entries = [line.split(maxsplit=2) for line in gemtally("list").splitlines()]
    assert [name for _, name, _ in entries] == [
        *catalog.queries(),
        *catalog.STREAMING_JOBS,
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("report nothing --source tables", "no report"),
        (
            "run --source no-such-folder",
            "there is no no-such-folder/wire_lines.parquet",
        ),
        ("run --source tcp://host", "lacks a host or a port"),
        ("ingest --source tables", "ingest reads from"),
        (
            "stream sessions --source tables --set pause=5",
            "the settings of sessions are {'gap_s': 1800}",
        ),
        ("list nothing", "no report or job"),
    ],
)
def test_invalid_arguments_exit_with_error_message(gemtally, command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        gemtally(command)
