"""Read and write web pages as WARC 1.1 archives with deduplicated payloads and a capture index.

An archive folder contains ``archives/*.warc.gz``, with one gzip member per record, and ``index``
(see ``capture_index``). A revisit's index entry also points to the response record that holds its payload.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from gemtally.llm.capture_index import (
    BLOCK_LINES,
    search_capture_index,
    write_capture_index,
)
from gemtally.llm.files import (
    FILE_BYTES,
    LOCATION,
    CorruptRecord,
    RangeReader,
    RecordWriter,
    partition_by_file_range,
)
from gemtally.llm.frames import with_group_aggregates
from gemtally.llm.tasks import map_records
from gemtally.storage import SharedPath, Workspace

_WRITTEN_SCHEMA = (
    f"page_id bigint, url string, content binary, is_revisit boolean, {LOCATION}"
)
_CAPTURE_SCHEMA = f"page_id bigint, url string, {LOCATION}, original struct<{LOCATION}>"
_RECORD_SCHEMA = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload binary"
# WARC 1.1 profile URI for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = b"\r\n\r\n"
_GZIP_LEVEL = 4


def write_archive(
    pages: DataFrame,
    archive_dir: SharedPath,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write and index one record per row of ``pages`` (``page_id``, ``url``, ``html``) in a new ``archive_dir``.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits. Null html becomes an empty payload, and payloads are never truncated.
    A null or empty URL is recorded as ``about:blank``. A row with a null id is written as a response and is never
    referenced by a revisit. Duplicate rows and rows that share an id each get their own record. Other columns are
    ignored, and empty input produces an empty index.
    """
    if (archive_dir / "index").exists():
        raise FileExistsError(f"{archive_dir.uri} already holds an archive")
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    formatter = WarcRecordFormatter(uuid.uuid4(), f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    archives_uri = (archive_dir / "archives").full_uri

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with closing(
            RecordWriter(archives_uri, ".warc.gz", file_bytes, formatter.file_heading)
        ) as writer:
            for row in rows:
                location = writer.append(
                    formatter.record(
                        row["page_id"], row["url"], row["payload"], row["first"]
                    )
                )
                page = {name: row[name] for name in ("page_id", "url", "content")}
                yield {**page, "is_revisit": row["first"] is not None, **location}

    with Workspace(archive_dir.spark, "warc") as workspace:
        written_records = workspace.store(
            map_records(
                _with_first_copy(pages, least_revisit_bytes),
                write_partition,
                _WRITTEN_SCHEMA,
            )
        )
        write_capture_index(
            _with_original(written_records),
            archive_dir / "index",
            f"{captured_at:%Y%m%d%H%M%S}",
            block_lines,
        )


def find_captures(
    archive_dir: SharedPath, queries: DataFrame, search: Column
) -> DataFrame:
    """Return the index entries matching ``queries``, using a ``search`` such as ``capture_index.exact_url("url")``."""
    return search_capture_index(archive_dir / "index", queries, search, _CAPTURE_SCHEMA)


def read_captures(archive_dir: SharedPath, captures: DataFrame) -> DataFrame:
    """Fetch the records for ``captures`` using range reads.

    Each row includes ``record_type``, ``refers_to`` (the original page id, for revisits), the full ``payload`` and
    its base32 SHA-1 ``payload_digest``. A payload that doesn't match its recorded digest fails the job.
    """
    archives_uri = (archive_dir / "archives").full_uri

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        with closing(RangeReader(archives_uri)) as reader:

            @lru_cache(maxsize=8)
            def read_original_payload(**location: object) -> bytes:
                return parse_record(reader.read(location))[1]

            for row in rows:
                headers, payload = parse_record(reader.read(row))
                if headers["WARC-Type"] == "revisit":
                    payload = read_original_payload(**row["original"])
                digest = _digest(payload)
                if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise CorruptRecord(
                        f"the payload of {headers['WARC-Record-ID']} doesn't match its digest"
                    )
                page_id, refers_to = (
                    headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
                )
                yield {
                    "page_id": page_id and int(page_id),
                    "url": row["url"],
                    "record_type": headers["WARC-Type"],
                    "refers_to": refers_to and int(refers_to),
                    "payload_digest": digest,
                    "payload": payload,
                }

    return map_records(
        partition_by_file_range(
            captures.select("url", "file", "offset", "length", "original")
        ),
        read_partition,
        _RECORD_SCHEMA,
    )


def _with_first_copy(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload``, its ``content`` hash and, for revisits, the ``first`` page with that hash."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        when(
            octet_length(payload) >= least_revisit_bytes, unhex(sha2(payload, 256))
        ).alias("content"),
    )
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    aggregates = {"first": first_page, "copies": count("*")}
    annotated_pages = with_group_aggregates(
        hashed_pages,
        "content",
        "page_id",
        aggregates,
        having=col("copies") > 1,
        how="left",
    )
    is_revisit = col("page_id") > col("first.page_id")
    return annotated_pages.select(
        "page_id",
        "url",
        "payload",
        "content",
        when(is_revisit, col("first")).alias("first"),
    )


def _with_original(written_records: DataFrame) -> DataFrame:
    """Return the written records, adding the location of the ``original`` response to each revisit."""
    is_original = ~col("is_revisit") & col("page_id").isNotNull()
    aggregates = {
        "original": F.min(when(is_original, struct("file", "offset", "length"))),
        "copies": count("*"),
    }
    annotated_records = with_group_aggregates(
        written_records,
        "content",
        "offset",
        aggregates,
        having=col("copies") > 1,
        how="left",
    )
    original_location = when(col("is_revisit"), col("original")).alias("original")
    return annotated_records.select(
        "page_id", "url", "file", "offset", "length", original_location
    )


@dataclass(frozen=True)
class WarcRecordFormatter:
    """Formats the records of one archive.

    Record ids are derived from the page id and payload digest, so tasks can reference each other's records.
    """

    namespace: uuid.UUID
    date: str

    def file_heading(self, filename: str) -> bytes:
        headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
        return self._member(
            "warcinfo",
            filename,
            headers,
            b"software: gemtally\r\nformat: WARC File Format 1.1\r\n",
        )

    def record(
        self, page_id: int | None, url: str | None, payload: bytes, first: dict | None
    ) -> bytes:
        """Serialize a response record, or a revisit record referencing the page ``first`` if one is given."""
        http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        digest = _digest(payload)
        record_key = None if page_id is None else (page_id, digest)
        headers = {
            "WARC-Target-URI": _target_uri(url),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if first is None:
            return self._member(
                "response", record_key, headers, http_headers.encode() + payload
            )
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id((first["page_id"], digest)),
            "WARC-Refers-To-Target-URI": _target_uri(first["url"]),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": first["page_id"],
        }
        return self._member(
            "revisit", record_key, headers | revisit_headers, http_headers.encode()
        )

    def _record_id(self, record_key: object) -> str:
        return f"<{(uuid.uuid4() if record_key is None else uuid.uuid5(self.namespace, str(record_key))).urn}>"

    def _member(
        self,
        record_type: str,
        record_key: object,
        headers: Mapping[str, object],
        block: bytes,
    ) -> bytes:
        base_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(record_key),
            "WARC-Date": self.date,
        }
        fields = {**base_headers, **headers, "Content-Length": len(block)}
        header_text = "\r\n".join(
            [
                "WARC/1.1",
                *(
                    f"{field}: {value}"
                    for field, value in fields.items()
                    if value is not None
                ),
            ]
        )
        return gzip.compress(
            b"".join((header_text.encode(), _END_OF_HEADERS, block, _END_OF_HEADERS)),
            _GZIP_LEVEL,
            mtime=0,
        )


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse one compressed record into its WARC headers and HTTP payload."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(_END_OF_HEADERS)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(_END_OF_HEADERS)[2]


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
