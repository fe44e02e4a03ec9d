"""Upserts for plain Parquet tables, which have no native ``MERGE`` support."""

import json
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

from gemtally.functions.times import WEEK, period_index
from gemtally.storage import OwnFiles, SharedPath, cached

_MANIFEST = "_parts.json"
# Maps each partition to the version in which it was last written.
Manifest = dict[int, int]


def week_partition(time_col: str, num_partitions: int = 520) -> Column:
    """Return the week index modulo ``num_partitions``, so bad timestamps can't create unbounded partitions."""
    return pmod(period_index(time_col, WEEK), lit(num_partitions))


class MergedTable:
    """A versioned copy-on-write table in which each commit rewrites only the affected partitions.

    Commit N writes its partitions to ``version=N``, followed by a manifest mapping each partition to
    its current version. Readers use the latest manifest, so they never see a partial commit, and a
    commit is skipped if its version already has a manifest. Superseded partitions are deleted only if
    this run wrote them.

    ``part`` is an integer partition expression over the table's key, such as ``week_partition``. It must
    not change during the table's lifetime. Concurrent writers are not supported.
    """

    def __init__(self, folder: SharedPath, schema: str, part: Column) -> None:
        self._folder = folder
        self._schema = schema
        self._part = part
        self._own = OwnFiles()
        self._superseded: list[SharedPath] = []

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return _read_latest_manifest(self._folder)[0]

    def read(self) -> DataFrame:
        return self._read(_read_latest_manifest(self._folder)[1])

    def merge(
        self,
        changes: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union ``changes`` with the affected partitions' existing rows, apply ``merge_fn`` and commit the result."""
        latest_version, manifest = _read_latest_manifest(self._folder)
        if version <= latest_version:
            return
        with cached(changes) if manifest else nullcontext():
            affected_partitions = self._touched(manifest, changes)
            merged = merge_fn(
                self._read(affected_partitions).unionByName(
                    changes, allowMissingColumns=True
                )
            )
            self._commit(merged, version, manifest, affected_partitions)

    def replace(self, keys: DataFrame, new_rows: DataFrame) -> None:
        """Delete all existing rows that match ``keys`` and insert ``new_rows`` in a single commit."""
        latest_version, manifest = _read_latest_manifest(self._folder)
        affected_partitions = self._touched(manifest, keys)
        unmatched = self._read(affected_partitions).join(
            keys, keys.columns, "left_anti"
        )
        self._commit(
            unmatched.unionByName(new_rows),
            latest_version + 1,
            manifest,
            affected_partitions,
        )

    def _touched(self, manifest: Manifest, df: DataFrame) -> Manifest:
        partitions = df.select(self._part).distinct().collect() if manifest else []
        return {part: manifest[part] for (part,) in partitions if part in manifest}

    def _commit(
        self, df: DataFrame, version: int, manifest: Manifest, replaced: Manifest
    ) -> None:
        version_dir = self._folder / f"version={version}"
        rebalanced = df.withColumn("part", self._part).hint("rebalance", "part")
        rebalanced.write.partitionBy("part").mode("overwrite").parquet(version_dir.uri)
        written = {
            _parse_partition_value(folder): version
            for folder in version_dir.glob("part=*")
        }
        unchanged = {
            part: part_version
            for part, part_version in manifest.items()
            if part not in replaced
        }
        (version_dir / _MANIFEST).write_text(json.dumps(unchanged | written))

        # Retain superseded files until the next commit so that in-flight reads can finish.
        for folder in self._superseded:
            self._own.retire(folder)
        for folder in (version_dir, *_get_partition_paths(self._folder, written)):
            self._own.add(folder)
        obsolete_dirs = [
            self._folder / f"version={v}"
            for v in set(replaced.values()) - set(unchanged.values())
        ]
        self._superseded = _get_partition_paths(self._folder, replaced) + obsolete_dirs

    def _read(self, manifest: Manifest) -> DataFrame:
        spark = self._folder.spark
        if not manifest:
            return spark.createDataFrame([], self._schema).limit(0)
        return spark.read.schema(self._schema).parquet(
            *(path.uri for path in _get_partition_paths(self._folder, manifest))
        )


def _read_latest_manifest(folder: SharedPath) -> tuple[int, Manifest]:
    version = max(
        (
            _parse_partition_value(path.parent)
            for path in folder.glob(f"version=*/{_MANIFEST}")
        ),
        default=-1,
    )
    if version < 0:
        return version, {}
    raw_manifest = json.loads((folder / f"version={version}" / _MANIFEST).read_text())
    return version, {
        int(part): part_version for part, part_version in raw_manifest.items()
    }


def _get_partition_paths(folder: SharedPath, manifest: Manifest) -> list[SharedPath]:
    return [
        folder / f"version={version}/part={part}" for part, version in manifest.items()
    ]


def _parse_partition_value(folder: SharedPath) -> int:
    return int(folder.name.partition("=")[2])
