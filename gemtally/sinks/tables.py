"""Batch writers that don't duplicate rows on a rerun."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gemtally.operators.joins import prefilter_by_keys
from gemtally.storage import SharedPath


def replace_partitions(
    df: DataFrame,
    path: str,
    *partition_by: str,
    file_format: str = "parquet",
    covered: DataFrame | None = None,
) -> DataFrame:
    """Write ``df`` with dynamic partition overwrite and return the full table.

    ``covered`` holds values (numbers or strings that need no escaping) for a subset of the partition columns.
    Every matching partition is overwritten, or truncated if ``df`` has no rows for it.

    Rebalancing before the write produces a few large files per partition while still splitting large
    partitions across many tasks.
    """
    old_files = (
        []
        if covered is None
        else _get_one_file_per_partition(
            SharedPath(df.sparkSession, path), partition_by, covered
        )
    )
    writer = (
        df.hint("rebalance", *partition_by)
        .write.format(file_format)
        .partitionBy(*partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    for stale_file in filter(SharedPath.exists, old_files):
        df.drop(*partition_by).limit(0).write.format(file_format).mode(
            "overwrite"
        ).save(stale_file.parent.uri)
    return (
        df.sparkSession.read.format(file_format)
        .schema(df.schema)
        .load(path)
        .select(*df.columns)
    )


def _get_one_file_per_partition(
    table_path: SharedPath, partition_by: Sequence[str], covered: DataFrame
) -> list[SharedPath]:
    """Return one file per existing partition matching ``covered``. Overwriting a partition deletes its file."""
    partitions = table_path.glob("/".join(f"{name}=*" for name in partition_by))
    covered_values = (
        {tuple(map(str, row)) for row in covered.distinct().collect()}
        if partitions
        else set()
    )

    def is_covered(partition: SharedPath) -> bool:
        partition_spec = dict(
            segment.split("=", 1)
            for segment in partition.uri.split("/")[-len(partition_by) :]
        )
        return tuple(partition_spec[name] for name in covered.columns) in covered_values

    return [
        file
        for partition in filter(is_covered, partitions)
        for file in partition.glob("part-*")[:1]
    ]


def append_missing(
    df: DataFrame, table_path: SharedPath, keys: Sequence[str]
) -> DataFrame:
    """Append rows whose key is not yet in the Parquet table, as a few large files, and return the full table.

    List the coarsest key column first: only existing rows that match on it are shuffled for the anti join.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if table_path.exists():
        existing = prefilter_by_keys(
            reader.parquet(table_path.uri), df.select(keys[0]).distinct(), keys[:1]
        )
        df = df.join(existing, list(keys), "left_anti")
    df.hint("rebalance", *keys).write.mode("append").parquet(table_path.uri)
    return reader.parquet(table_path.uri)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and return the table. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
