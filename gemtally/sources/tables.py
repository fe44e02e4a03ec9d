"""Input table definitions and their schemas."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gemtally.settings import get_core_count
from gemtally.storage import SharedPath

# Spark's minimum file split is 4 MB, but parsing far less compressed text already justifies a separate task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_TEXT_BYTES_PER_TASK = 256 * 1024


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory.

    ``arrival`` is the arrival timestamp column. ``line_key`` is the unique key for tables of raw
    text lines.
    """

    name: str
    schema: str
    arrival: str | None = None
    line_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def require(self, spark: SparkSession, data_dir: str) -> None:
        """Raise if the table does not exist. A streaming read would silently treat it as empty."""
        if not SharedPath(spark, self.path(data_dir)).exists():
            raise FileNotFoundError(f"there is no {self.path(data_dir)}")

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the on-disk size in bytes."""
        return SharedPath(spark, self.path(data_dir)).size()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the declared columns, excluding any added by partition discovery."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .selectExpr(*self.columns)
        )

    def read_for_parsing(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.dealt_out(self.read(spark, data_dir), data_dir)

    def dealt_out(self, df: DataFrame, data_dir: str) -> DataFrame:
        """Repartition this table's rows if they are raw text with too few input splits to utilize the cluster."""
        spark = df.sparkSession
        size_bytes = self.size(spark, data_dir) if self.line_key else 0
        num_tasks = min(get_core_count(spark), size_bytes // _TEXT_BYTES_PER_TASK)
        return (
            df.repartition(num_tasks, *self.line_key)
            if num_tasks > 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES)
            else df
        )

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the table's existing and new files, reading about ``batch_bytes`` per micro-batch."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # The file source expects a literal path to be an existing directory. A glob can match a file, or nothing yet.
        return reader.parquet(self.path(data_dir).removesuffix("parquet") + "{parquet}")


WIRE_LINES = Table(
    "wire_lines",
    "line_id bigint, feed_id bigint, ingest_ts timestamp, payload string",
    arrival="ingest_ts",
    line_key=("line_id",),
)
FEEDS = Table(
    "feeds",
    "feed_id bigint, target_rate int, producers int, budget bigint, p_purchase double, p_ad double",
)
PURCHASES = Table(
    "purchases",
    "purchase_id bigint, user_id bigint, gem_pack_id bigint, price double, "
    "purchase_time timestamp, process_time timestamp",
    arrival="process_time",
)
ADS = Table(
    "ads",
    "ad_id bigint, user_id bigint, gem_pack_id bigint, ad_time timestamp, process_time timestamp",
    arrival="process_time",
)
GEM_PACKS = Table("gem_packs", "gem_pack_id bigint, list_price double")
RECORDING_LINES = Table(
    "recording_lines",
    "recording_id bigint, line_no bigint, csv_text string",
    line_key=("recording_id", "line_no"),
)
BENCH_RUNS = Table(
    "bench_runs",
    "run_id bigint, job_mode string, build_no int, workers int, target_rate int, started_at timestamp",
)
RESULT_LINES = Table(
    "result_lines",
    "run_id bigint, file_name string, line_no bigint, payload string",
    line_key=("run_id", "file_name", "line_no"),
)
JOIN_CHANGES = Table(
    "join_changes",
    "run_id bigint, change_no bigint, change_kind string, user_id bigint, gem_pack_id bigint, "
    "purchase_time timestamp, process_time timestamp, ad_time timestamp, ad_process_time timestamp",
    arrival="process_time",
)

ALL_TABLES = (
    WIRE_LINES,
    FEEDS,
    PURCHASES,
    ADS,
    GEM_PACKS,
    RECORDING_LINES,
    BENCH_RUNS,
    RESULT_LINES,
    JOIN_CHANGES,
)
