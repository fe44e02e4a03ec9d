"""Paths on the cluster's shared file system, and scratch tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gemtally.session import session_settings

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system accessible to Spark."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: object) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def full_uri(self) -> str:
        """The fully qualified URI, including the scheme and host that non-Spark libraries require."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list["SharedPath"]:
        """Return the paths under this directory that match ``pattern``, sorted by URI."""
        statuses = self._file_system.globStatus((self / pattern)._path) or []
        return [
            SharedPath(self.spark, uri)
            for uri in sorted(status.getPath().toString() for status in statuses)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by writing and renaming a temporary file. It must not already exist."""
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = temp_path._file_system.create(temp_path._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        target.parent.make_folder()
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class OwnFiles:
    """Tracks the files and directories written by this run, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._written: set[str] = set()

    def add(self, path: SharedPath) -> None:
        self._written.add(path.uri)

    def write_text(self, path: SharedPath, text: str) -> None:
        path.write_text(text)
        self.add(path)

    def retire(self, path: SharedPath) -> None:
        """Delete ``path`` only if this run wrote it."""
        if path.uri in self._written:
            self._written.remove(path.uri)
            path._file_system.delete(path._path, True)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _get_local_root()
    return SharedPath(spark, root)


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="gemtally-")).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Create a uniquely named shared directory that is deleted when the application exits."""
    folder = get_shared_root(spark) / f"gemtally-{label}-{uuid.uuid4().hex}"
    folder.make_folder()
    folder._file_system.deleteOnExit(folder._path)
    return folder


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage."""
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, label) / "rows").uri
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._own = OwnFiles()
        self._folders: dict[DataFrame, SharedPath] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a table in this workspace and clean up its shuffle files."""
        folder = create_scratch_folder(self._spark, self._label)
        self._own.add(folder)
        with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
            rows.write.parquet((folder / "rows").uri)
        table = rows.sparkSession.read.schema(rows.schema).parquet(
            (folder / "rows").uri
        )
        self._folders[table] = folder
        return table

    def replace(self, old_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a new table, then delete ``old_table``."""
        new_table = self.store(rows)
        self.release(old_table)
        return new_table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._own.retire(self._folders.pop(table))
