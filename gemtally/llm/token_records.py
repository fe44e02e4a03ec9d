"""Token sequences as length-delimited binary records, with a separate offset index for shuffled reads.

A folder holds ``records/*.rec`` and the Parquet table ``index``. All numbers are little-endian::

    record  = uint64 length of payload, uint32 checksum of that length, payload, uint32 checksum of payload
    payload = uint8 bytes per id (2 or 4), bool has a document id, int64 document id, the token ids

Checksums are masked CRC-32s (rotated and offset), so they stay reliable on data with embedded checksums. Each
file can be read sequentially on its own; the index lets any task fetch any record with one range read.
"""

import struct
import zlib
from collections.abc import Iterator
from contextlib import closing
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from gemtally.llm.files import (
    FILE_BYTES,
    LOCATION,
    CorruptRecord,
    RangeReader,
    RecordWriter,
    partition_by_file_range,
)
from gemtally.llm.frames import with_prefix_sum
from gemtally.llm.tasks import map_records
from gemtally.llm.token_ids import ID_TYPE, ids_or_empty
from gemtally.settings import get_shuffle_partitions
from gemtally.storage import SharedPath, Workspace

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<B?q")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_MASK_OFFSET = 0xA282EAD8


def write_token_records(
    docs: DataFrame,
    ids: Column,
    folder: SharedPath,
    id_column: str = "doc_id",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write the packed ``ids`` of each row into a new ``folder``, in ascending order of the integer ``id_column``.

    ``ids`` is evaluated after the single shuffle, so an expensive tokenizer runs only once. The index contains
    ``doc_id``, the record's location, ``n_tokens`` and ``start``, the total token count of all preceding records.

    Null ids are written as an empty sequence, and sequences are never split across records. Rows with a null
    document id sort first, duplicate rows each get a record, and empty input gives an empty index. Other
    columns are ignored.
    """
    records_uri = (folder / "records").full_uri

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with closing(RecordWriter(records_uri, ".rec", file_bytes)) as writer:
            for row in rows:
                sequence = np.frombuffer(row["ids"], ID_TYPE)
                location = writer.append(encode_record(row["doc_id"], sequence))
                yield {"doc_id": row["doc_id"], **location, "n_tokens": len(sequence)}

    if (folder / "index").exists():
        raise FileExistsError(f"{folder.uri} already holds token records")
    ordered = docs.repartitionByRange(
        get_shuffle_partitions(folder.spark), id_column
    ).sortWithinPartitions(id_column)
    sequences = ordered.select(
        col(id_column).cast("long").alias("doc_id"), ids_or_empty(ids).alias("ids")
    )
    with Workspace(folder.spark, "token-records") as workspace:
        entries = workspace.store(
            map_records(
                sequences,
                write_partition,
                f"doc_id bigint, {LOCATION}, n_tokens bigint",
            )
        )
        index = with_prefix_sum(
            entries, [], ["file", "offset"], col("n_tokens"), "start", workspace
        )
        index.write.parquet((folder / "index").uri)


def read_index(folder: SharedPath) -> DataFrame:
    return folder.spark.read.parquet((folder / "index").uri)


def read_token_records(
    folder: SharedPath, entries: DataFrame | None = None, seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and the packed ``ids`` for the given index ``entries`` (default: all records).

    With a ``seed``, records are returned in a reproducible random order; only the index is shuffled.
    Both checksums of every record are verified, and a corrupt record fails the job.
    """
    records_uri = (folder / "records").full_uri

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with closing(RangeReader(records_uri)) as reader:
            for row in rows:
                doc_id, sequence = decode_record(reader.read(row))
                yield {
                    "doc_id": doc_id,
                    "start": row["start"],
                    "ids": sequence.astype(ID_TYPE).tobytes(),
                }

    entries = (read_index(folder) if entries is None else entries).select(
        "doc_id", "file", "offset", "length", "start"
    )
    if seed is None:
        entries = partition_by_file_range(entries)
    else:
        sort_key = xxhash64(lit(seed), "doc_id", "start")
        entries = entries.repartitionByRange(
            get_shuffle_partitions(folder.spark), sort_key
        ).sortWithinPartitions(sort_key)
    return map_records(
        entries, read_partition, "doc_id bigint, start bigint, ids binary"
    )


def scan_records(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the document id and token ids of each record in a file, without needing Spark or the index."""
    while header := stream.read(_HEADER_BYTES):
        yield decode_record(
            header
            + stream.read(_LENGTH.unpack(_verify_checksum(header))[0] + _CHECKSUM.size)
        )


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 2**16 else 4
    payload = (
        _PAYLOAD_HEAD.pack(width, doc_id is not None, doc_id or 0)
        + ids.astype(f"<u{width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, _masked_checksum(length), payload, _masked_checksum(payload))
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    (length,), payload = _LENGTH.unpack(
        _verify_checksum(record[:_HEADER_BYTES])
    ), _verify_checksum(record[_HEADER_BYTES:])
    if length != len(payload):
        raise CorruptRecord(f"a record announces {length} bytes but has {len(payload)}")
    width, has_id, doc_id = _PAYLOAD_HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_PAYLOAD_HEAD.size
    )


def _masked_checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_OFFSET) % 2**32)


def _verify_checksum(data: bytes) -> bytes:
    """Verify the trailing checksum and return the bytes that precede it."""
    content = data[: -_CHECKSUM.size]
    if data[-_CHECKSUM.size :] != _masked_checksum(content):
        raise CorruptRecord("a token record doesn't match its checksum")
    return content
