"""Validate, quarantine and repair wire lines, and profile the schemas that feeds send."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from gemtally.functions.duckdb_sql import json_members_sql
from gemtally.functions.json_text import explode_json_members, json_layout
from gemtally.operators.joins import lookup_join
from gemtally.sinks.tables import append_missing, write_new_table
from gemtally.sources.tables import WIRE_LINES
from gemtally.sources.wire import (
    CHECKED_LINES_SQL,
    WIRE_FIELDS,
    filter_accepted_lines,
    decode_lines,
    decode_lines_with_repair,
    filter_rejected_lines,
)
from gemtally.storage import SharedPath, Workspace, materialize, create_scratch_folder


@dataclass(frozen=True)
class ValidationResult:
    """Accepted and rejected lines. ``rejected`` is the stored quarantine table; the counts reflect that write."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_count: int
    rejected_count: int


def quarantine_lines(lines: DataFrame, path: str) -> ValidationResult:
    """Write invalid lines and their rejection reasons to a new table, and reconcile row counts with the input."""
    decoded = decode_lines(lines)
    observation = Observation()
    observed = decoded.observe(
        observation, count("*").alias("lines"), count("kind").alias("accepted")
    )
    rejected = write_new_table(filter_rejected_lines(observed), path)
    result = ValidationResult(
        filter_accepted_lines(decoded),
        rejected,
        observation.get["accepted"],
        rejected.count(),
    )
    if result.accepted_count + result.rejected_count != observation.get["lines"]:
        raise RuntimeError(
            f"{path} holds {result.rejected_count} lines, which doesn't square with {observation.get}"
        )
    return result


def load_until_first_invalid(lines: DataFrame, folder: SharedPath) -> DataFrame:
    """Write each feed's records before its first invalid line to ``records``, then write and return a ``report``."""
    decoded = materialize(decode_lines(lines).drop("rejected"), "decoded-lines")
    is_invalid = col("kind").isNull()
    sort_key = struct("ingest_ts", "line_id")
    first_invalid = (
        decoded.filter(is_invalid).groupBy("feed_id").agg(F.min(sort_key).alias("stop"))
    )
    with_cutoff = lookup_join(decoded, first_invalid, ["feed_id"])
    is_loaded = col("stop").isNull() | (sort_key < col("stop"))
    write_new_table(
        with_cutoff.filter(is_loaded).drop("stop"), (folder / "records").uri
    )

    cutoff_columns = [
        col("stop.line_id").alias("stop_line_id"),
        col("stop.ingest_ts").alias("stop_ts"),
    ]
    count_conditions = {
        "total_lines": lit(True),
        "loaded_lines": is_loaded,
        "invalid_lines": is_invalid,
    }
    report = with_cutoff.groupBy("feed_id", *cutoff_columns).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    return write_new_table(
        report.select("feed_id", *count_conditions, "stop_line_id", "stop_ts"),
        (folder / "report").uri,
    )


def repair_lines(rejected: DataFrame, folder: SharedPath) -> DataFrame:
    """Append records recovered from quarantined lines to the typed ``records`` table, and return that table.

    Lines that are not fully recovered are written to ``quarantine`` unchanged. Both writes are idempotent.
    """
    with Workspace(folder.spark, "repair") as workspace:
        fragments = workspace.store(decode_lines_with_repair(rejected))
        unrecovered = (
            fragments.filter(col("kind").isNull()).select(*rejected.columns).distinct()
        )
        append_missing(unrecovered, folder / "quarantine", ["line_id"])
        fields = (field.column for field in WIRE_FIELDS)
        records = fragments.filter(col("kind").isNotNull()).select(
            "line_id", "piece_no", "ingest_ts", "kind", *fields
        )
        return append_missing(records, folder / "records", ["line_id", "piece_no"])


def quarantine_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover purchases and ads from lines with concatenated objects, quoted numbers or millisecond timestamps.

    Returns one row per recovered object; ``piece_no`` is the object's position within its line.
    """
    rejected = filter_rejected_lines(
        decode_lines(WIRE_LINES.read_for_parsing(spark, data_dir))
    )
    return repair_lines(rejected, create_scratch_folder(spark, "repair"))


def wire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid wire lines, each with its first matching rejection reason.

    Lets errors be reported to producers while the jobs keep running. In order of precedence, the reasons are
    empty, malformed, not_object, bad_user, bad_pack, bad_time and bad_price.
    """
    quarantine_path = create_scratch_folder(spark, "wire") / "quarantine"
    return quarantine_lines(
        WIRE_LINES.read_for_parsing(spark, data_dir), quarantine_path.uri
    ).rejected.drop("ingest_ts")


def wire_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's first invalid line and the number of lines loaded before it.

    For consumers that prefer to fail fast rather than skip invalid lines. Lines are ordered by ingestion time
    and then ID, and a stopped feed does not block the others.
    """
    return load_until_first_invalid(
        WIRE_LINES.read_for_parsing(spark, data_dir),
        create_scratch_folder(spark, "strict-load"),
    )


def wire_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's JSON keys and value types, with line counts and first-seen and last-seen timestamps.

    Lines are pre-aggregated by JSON layout, so only the few distinct layouts need to be exploded by key.
    """
    layouts = (
        WIRE_LINES.read_for_parsing(spark, data_dir)
        .groupBy("feed_id", json_layout(col("payload")).alias("layout"))
        .agg(
            count("*").alias("lines"),
            F.min("ingest_ts").alias("first"),
            F.max("ingest_ts").alias("last"),
        )
    )
    return (
        explode_json_members(layouts, "layout")
        .groupBy("feed_id", "key_name", "json_kind")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


WIRE_QUARANTINE_SQL = f"SELECT line_id, feed_id, reason, payload FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL"

WIRE_STRICT_LOAD_SQL = f"""
SELECT feed_id, count(*) AS total_lines, count(*) FILTER (invalid_so_far = 0) AS loaded_lines,
       count(reason) AS invalid_lines,
       first(line_id ORDER BY ingest_ts, line_id) FILTER (invalid_so_far > 0) AS stop_line_id,
       min(ingest_ts) FILTER (invalid_so_far > 0) AS stop_ts
FROM (SELECT *, count(reason) OVER (PARTITION BY feed_id ORDER BY ingest_ts, line_id) AS invalid_so_far
      FROM ({CHECKED_LINES_SQL}))
GROUP BY ALL
"""

WIRE_SCHEMA_PROFILE_SQL = f"""
SELECT feed_id, key_name, CASE
           WHEN token[1] = '"' THEN 'string' WHEN token[1] = '{{' THEN 'object' WHEN token[1] = '[' THEN 'array'
           WHEN token IN ('true', 'false') THEN 'boolean' WHEN token = 'null' THEN 'null'
           WHEN regexp_full_match(token, '-?[0-9]+') THEN 'integer' ELSE 'float' END AS json_kind,
       count(*) AS line_count, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen
FROM (
    SELECT line_id, feed_id, ingest_ts, key_name, arg_max(token, place) AS token
    FROM (SELECT *, unnest(member_keys) AS key_name, unnest(member_values)::VARCHAR AS token,
                 generate_subscripts(member_keys, 1) AS place
          FROM ({json_members_sql("wire_lines")}))
    GROUP BY ALL)
GROUP BY ALL
"""
