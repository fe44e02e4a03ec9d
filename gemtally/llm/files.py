"""Binary record I/O for tasks that write to and read from a shared folder.

Every task attempt writes uniquely named files and returns the location of each record. The locations are
written to a Parquet index through Spark's commit protocol, and readers rely only on that index. Files from
failed or duplicate attempts are therefore never read, and nothing has to be renamed or deleted.
"""

import uuid
from collections.abc import Callable

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from gemtally.settings import get_shuffle_partitions

LOCATION = "file string, offset bigint, length bigint"
FILE_BYTES = 1 << 30
# Records that start in the same file split are read by the same task.
_READ_SPLIT_BYTES = 4 << 20
_OPEN_FILES = 16


class CorruptRecord(ValueError):
    """A stored record is truncated or doesn't match its checksum."""


class RecordWriter:
    """Appends records to new files in ``folder``, rolling over whenever a file reaches ``file_bytes``."""

    def __init__(
        self,
        folder: str,
        suffix: str,
        file_bytes: int = FILE_BYTES,
        header_fn: Callable[[str], bytes] | None = None,
    ) -> None:
        self._system, self._folder = FileSystem.from_uri(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._heading = header_fn
        self._stream: NativeFile | None = None
        self._name, self._files, self._offset = "", 0, 0

    def append(self, record: bytes) -> dict:
        """Write ``record`` and return its location."""
        if self._stream is None or self._offset >= self._file_bytes:
            self._start_file()
        location = {"file": self._name, "offset": self._offset, "length": len(record)}
        self._offset += self._stream.write(record)
        return location

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()

    def _start_file(self) -> None:
        self.close()
        self._name = f"part-{TaskContext.get().partitionId():06}-{self._files:04}-{uuid.uuid4().hex}{self._suffix}"
        self._files += 1
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(
            f"{self._folder}/{self._name}", None, buffer_size=1 << 20
        )
        self._offset = (
            self._stream.write(self._heading(self._name)) if self._heading else 0
        )


class RangeReader:
    """Reads byte ranges of the files in ``folder``, keeping the last few files open."""

    def __init__(self, folder: str) -> None:
        self._system, self._folder = FileSystem.from_uri(folder)
        self._streams: dict[str, NativeFile] = {}

    def read(self, location: dict) -> bytes:
        name = location["file"]
        if name not in self._streams:
            if len(self._streams) == _OPEN_FILES:
                self._streams.pop(next(iter(self._streams))).close()
            self._streams[name] = self._system.open_input_file(f"{self._folder}/{name}")
        content = self._streams[name].read_at(location["length"], location["offset"])
        if len(content) != location["length"]:
            raise CorruptRecord(
                f"{name} ends inside the record at byte {location['offset']}"
            )
        return content

    def close(self) -> None:
        for stream in self._streams.values():
            stream.close()


def partition_by_file_range(locations: DataFrame) -> DataFrame:
    """Repartition ``locations`` by file split to spread reads across tasks, sorted so each task reads sequentially."""
    split_id = floor(col("offset") / _READ_SPLIT_BYTES)
    partitioned_df = locations.repartition(
        get_shuffle_partitions(locations.sparkSession), "file", split_id
    )
    return partitioned_df.sortWithinPartitions("file", "offset")
