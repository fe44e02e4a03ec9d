"""Tests for k-d tree sharding: size balance, slot assignment and bounding boxes."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gemtally.llm import queries
from gemtally.llm.sharding import assign_shards, shard_bounds, write_shards
from gemtally.llm.tables import DOCUMENTS
from gemtally.session import session_settings
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import stored, with_conflicting_columns

POINTS_SCHEMA = "doc_id bigint, size bigint, x double, y string"


def assert_balanced_and_gapless(rows, num_shards):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert sorted(rows_by_shard) == list(range(num_shards))
    for shard in rows_by_shard.values():
        assert abs(sum(row.size for row in shard) - mean_shard_size) <= max_row_size
        assert [
            row.slot for row in sorted(shard, key=lambda row: (row.doc_id, row.slot))
        ] == list(range(len(shard)))


def test_query_assigns_all_documents_to_balanced_shards(spark, medium_dir):
    rows = queries.balanced_shards(spark, medium_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(DOCUMENTS, medium_dir)
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_balanced_and_gapless(rows, 24)


def test_partitions_grid_into_quadrants_and_writes_shards(spark, tmp_path):
    grid = [(8 * x + y, 10, x, 1000 * y) for x in range(8) for y in range(8)]
    df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, size bigint, x int, y timestamp", grid),
        "shard",
        "row",
        "bytes",
    )
    assignments_df = assign_shards(df, ["x", "y"], target_bytes=170)
    bounds_df = shard_bounds(assignments_df, ["x", "y"]).selectExpr(
        "bytes", "x_range.*", "unix_micros(y_range.least) AS y"
    )
    assert collect_sorted_tuples(bounds_df) == [
        (160, 0, 3, 0),
        (160, 0, 3, 4000),
        (160, 4, 7, 0),
        (160, 4, 7, 4000),
    ]

    write_shards(df, assignments_df, str(tmp_path / "shards"))
    (file,) = (tmp_path / "shards" / "shard=3").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(16))


def test_hot_key_is_split_across_blocks(spark):
    points = [
        (i, 5 + i % 7, *((1.0, "hot") if i % 3 else (i, "cold"))) for i in range(600)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_balanced_and_gapless(
            assign_shards(
                make_df(spark, POINTS_SCHEMA, points * 2), ["x", "y"], shards=5
            ).collect(),
            5,
        )


def test_handles_nulls_and_fewer_rows_than_shards(spark):
    points = [
        (None, 4, None, None),
        (1, None, float("nan"), ""),
        (2, 10**12, float("inf"), "a"),
        (3, 0, 1.0, "a"),
    ]
    rows = assign_shards(
        make_df(spark, POINTS_SCHEMA, points), ["x", "y"], shards=6
    ).collect()
    assert len({(row.shard, row.slot) for row in rows}) == 4
    assert all(0 <= row.shard < 6 for row in rows)


def test_handles_empty_input_and_requires_shard_count_or_target_size(spark):
    assert (
        assign_shards(make_df(spark, POINTS_SCHEMA, []), ["x"], shards=2).collect()
        == []
    )
    assert (
        assign_shards(
            make_df(spark, POINTS_SCHEMA, []), ["x"], target_bytes=9
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="target_bytes"):
        assign_shards(make_df(spark, POINTS_SCHEMA, []), ["x"])


def test_rows_with_duplicate_or_null_ids_are_written_exactly_once(spark, tmp_path):
    points = [
        (None, 5, 0.0, "a"),
        (None, 5, 1.0, "b"),
        (1, 5, 2.0, "c"),
        (1, 5, 2.0, "c"),
        (1, 5, 3.0, "d"),
    ]
    df = make_df(spark, POINTS_SCHEMA, points)
    assignments_df = assign_shards(df, ["x"], shards=2)
    write_shards(df, assignments_df, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(output_df, *df.columns) == points
    assert collect_sorted_tuples(
        output_df, "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assignments_df, "doc_id", "shard", "slot")


def test_rows_with_skewed_id_are_written_to_assigned_shards(spark, tmp_path):
    points = [(None, 5, float(-i // 2), "a") for i in range(1, 201)]
    df = make_df(spark, POINTS_SCHEMA, points)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assignments_df = assign_shards(df, ["x"], shards=3)
        write_shards(df, assignments_df, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        output_df, "x", "shard", "slot"
    ) == collect_sorted_tuples(assignments_df, "x", "shard", "slot")


def test_write_rejects_row_without_shard_assignment(spark, tmp_path):
    points = [(1, 5, 0.0, "a"), (2, 5, 1.0, "b")]
    assignments_df = assign_shards(
        make_df(spark, POINTS_SCHEMA, points[:1]), ["x"], shards=1
    )
    with pytest.raises(Exception, match="no shard was assigned"):
        write_shards(
            make_df(spark, POINTS_SCHEMA, points),
            assignments_df,
            str(tmp_path / "shards"),
        )
