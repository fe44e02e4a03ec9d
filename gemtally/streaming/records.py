"""Stateless jobs that decode the line stream and store its records."""

from pyspark.sql import DataFrame, SparkSession

from gemtally.sources.activity import union_activity
from gemtally.sources.tables import WIRE_LINES
from gemtally.sources.wire import (
    CHECKED_LINES_SQL,
    VALID_RECORDS_SQL,
    filter_accepted_lines,
    decode_lines,
    inspect_lines,
    filter_rejected_lines,
    typed_ads,
    typed_purchases,
)
from gemtally.storage import SharedPath
from gemtally.streaming.replay import drain
from gemtally.streaming.run import StreamRun


def pass_through(lines: DataFrame, run: StreamRun, strict: bool = False) -> None:
    """Append every valid JSON line, decoded but unfiltered, to ``records``, and the rest to ``quarantine``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run.append("records", filter_accepted_lines(batch_df), batch_id)
        run.append("quarantine", filter_rejected_lines(batch_df), batch_id)

    run.execute(inspect_lines(lines, strict), write_batch, cache=True)


def split_lines(lines: DataFrame, run: StreamRun, strict: bool = False) -> None:
    """Append every line to exactly one of ``purchases``, ``ads`` and ``quarantine``."""
    run.execute(
        decode_lines(lines, strict),
        lambda batch_df, batch_id: store_typed(batch_df, batch_id, run),
        cache=True,
    )


def store_typed(decoded: DataFrame, batch_id: int, run: StreamRun) -> None:
    run.append("purchases", typed_purchases(decoded), batch_id)
    run.append("ads", typed_ads(decoded), batch_id)
    run.append("quarantine", filter_rejected_lines(decoded), batch_id)


def register_typed_views(run: StreamRun, database: str | None = None) -> None:
    """Register the outputs of ``split_lines`` as the views ``typed_purchases`` and ``typed_ads``.

    Later batches become visible once they are written to both tables. The views are persisted in the
    catalog under ``database`` if one is given, and are session-scoped temporary views otherwise.
    """
    scope, prefix = ("", f"{database}.") if database else ("TEMPORARY", "")
    last_finished_batch_sql = (
        f"SELECT max(CAST(value AS BIGINT)) FROM text.{_quote_path(run.finished)}"
    )
    for output in ("purchases", "ads"):
        source_table = f"parquet.{_quote_path(run.folder / output)}"
        query = f"SELECT * EXCEPT (batch_id) FROM {source_table} WHERE batch_id <= ({last_finished_batch_sql})"
        run.spark.sql(
            f"CREATE OR REPLACE {scope} VIEW {prefix}typed_{output} AS {query}"
        )


def _quote_path(path: SharedPath) -> str:
    return f"`{path.uri.replace('`', '``')}`"


def typed_records(run: StreamRun) -> DataFrame:
    """Register the two typed views over ``split_lines`` output and return their union, one row per valid line."""
    register_typed_views(run)
    records = union_activity(
        run.spark.table("typed_purchases"), run.spark.table("typed_ads")
    )
    return records.select(records["record_id"].alias("line_id"), "*").drop("record_id")


def passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wire lines and return every valid JSON line, decoded on a best-effort basis.

    Useful for inspecting what a feed actually sends. Arrays, scalars and objects with invalid fields are all
    retained, with nulls where a field has the wrong type; ``json_kind`` gives each line's JSON type.
    """
    return drain(spark, data_dir, [WIRE_LINES], pass_through).read("records")


def typed_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the valid wire lines into purchase and ad tables, and read them back through their views.

    Downstream queries can then skip JSON parsing. Both timestamps are truncated to milliseconds, and every
    line is written to exactly one of the two tables or the quarantine.
    """
    return typed_records(drain(spark, data_dir, [WIRE_LINES], split_lines))


PASSTHROUGH_JOB_SQL = f"""
SELECT line_id, ingest_ts, json_kind, user_id, gem_pack_id, price, event_s, has_price
FROM ({CHECKED_LINES_SQL}) WHERE json_kind IS NOT NULL
"""

TYPED_TABLES_JOB_SQL = f"""
SELECT line_id, kind, user_id, gem_pack_id, price, event_time, process_time FROM ({VALID_RECORDS_SQL})
"""
