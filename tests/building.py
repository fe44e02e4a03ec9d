"""Helpers for building test tables from Python rows. Timestamps are given as epoch microseconds."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gemtally.sources.tables import Table

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 3_600 * SECOND
DAY = 86_400 * SECOND

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(
    data_dir: Path, table: Table, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append ``rows`` to the table's directory as a new Parquet file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(table.schema, rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def purchase_line(user_id: int, pack_id: int, price: object, time: float) -> str:
    return f'{{"userID": {user_id}, "gemPackID": {pack_id}, "price": {price}, "time": {time}}}'


def ad_line(user_id: int, pack_id: int, time: float) -> str:
    return f'{{"userID": {user_id}, "gemPackID": {pack_id}, "time": {time}}}'
