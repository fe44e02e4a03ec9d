"""A two-level index of web captures by reversed-host URL key.

Captures are range-partitioned by key into sorted parts. Each part is a file of gzip blocks of CDXJ lines
(``key time json``) plus a sparse block index with the first key and byte range of each block. The Parquet
table ``parts`` stores each part's key range. A lookup binary-searches the parts, then their block indexes,
then the lines in each block, and reads only the blocks it needs. A hot key spans multiple parts, so its
lookup is distributed across multiple tasks.
"""

import gzip
import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from gemtally.functions.columns import ColumnOrName
from gemtally.llm.files import LOCATION, RangeReader, RecordWriter
from gemtally.llm.tasks import clean_text, map_records
from gemtally.llm.urls import reversed_host, url_key
from gemtally.settings import get_shuffle_partitions
from gemtally.storage import SharedPath

BLOCK_LINES = 1_000
# Sorts after every UTF-8 byte, so appending it to a prefix gives the upper bound of a prefix scan.
_MAX_KEY_SENTINEL = b"\xff"


def exact_url(url: ColumnOrName) -> Column:
    """Build the search prefixes for captures with the same key as ``url``."""
    return array(concat(url_key(clean_text(url)), lit(" ")))


def below_url(url: ColumnOrName) -> Column:
    """Build the search prefixes for captures on the same host whose path and query start with those of ``url``."""
    return array(url_key(clean_text(url)))


def whole_domain(host: ColumnOrName) -> Column:
    """Build the search prefixes for captures of ``host`` and all its subdomains."""
    return array(
        *(concat(reversed_host(clean_text(host)), lit(delimiter)) for delimiter in "),")
    )


def write_capture_index(
    captures: DataFrame,
    folder: SharedPath,
    timestamp: str,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Index ``captures`` by the ``url`` column. All columns are serialized into each line's JSON payload."""
    blocks_uri = (folder / "blocks").full_uri

    def write_part(rows: Iterator[dict]) -> Iterator[dict]:
        block_index, last_key = [], None
        with closing(RecordWriter(blocks_uri, ".cdxj.gz")) as writer:
            while block := [row["line"] for row in islice(rows, block_lines)]:
                location = writer.append(
                    gzip.compress(
                        "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                    )
                )
                block_index.append({"key": _extract_key(block[0]), **location})
                last_key = _extract_key(block[-1])
        if block_index:
            with closing(RecordWriter(blocks_uri, ".directory.json")) as writer:
                location = writer.append(json.dumps(block_index).encode())
            yield {"first_key": block_index[0]["key"], "last_key": last_key, **location}

    lines = captures.select(
        concat_ws(" ", url_key("url"), lit(timestamp), to_json(struct("*"))).alias(
            "line"
        )
    )
    sorted_df = lines.repartitionByRange(
        get_shuffle_partitions(folder.spark), "line"
    ).sortWithinPartitions("line")
    parts = map_records(
        sorted_df, write_part, f"first_key string, last_key string, {LOCATION}"
    )
    parts.write.parquet((folder / "parts").uri)


def search_capture_index(
    folder: SharedPath, queries: DataFrame, search_prefixes: Column, schema: str
) -> DataFrame:
    """Return the captures matching ``search_prefixes`` evaluated on ``queries``, parsed with ``schema``.

    Prefixes are deduplicated; a capture matching several distinct prefixes is returned once for each.
    """
    blocks_uri = (folder / "blocks").full_uri
    # Safe to collect: one row per task that wrote the index, regardless of the number of captures.
    part_rows = [
        row.asDict()
        for row in folder.spark.read.parquet((folder / "parts").uri).collect()
    ]
    parts = sorted(part_rows, key=itemgetter("first_key", "last_key"))
    start = _bisect_left([part["last_key"] for part in parts], col("prefix"))
    end = _bisect_left(
        [part["first_key"] for part in parts], concat("prefix", lit(_MAX_KEY_SENTINEL))
    )

    def search_parts(rows: Iterator[dict]) -> Iterator[dict]:
        with closing(RangeReader(blocks_uri)) as reader:
            for part_id, lookups in groupby(rows, itemgetter("part")):
                part = IndexPart(reader, parts[part_id])
                for row in lookups:
                    yield from (
                        {"json": line.split(b" ", 2)[2].decode()}
                        for line in part.lines(row["prefix"])
                    )

    prefixes = queries.select(
        explode(search_prefixes.cast("array<binary>")).alias("prefix")
    ).distinct()
    routed_df = prefixes.withColumn(
        "part", explode(when(start < end, sequence(start, end - 1)))
    )
    sorted_df = routed_df.repartition(
        get_shuffle_partitions(folder.spark), "part"
    ).sortWithinPartitions("part", "prefix")
    return map_records(sorted_df, search_parts, "json string").select(
        inline(array(from_json("json", schema)))
    )


def _bisect_left(keys: list[str], value: Column) -> Column:
    """Count the sorted ``keys`` that are bytewise less than ``value``, using binary search."""
    key_array = from_json(lit(json.dumps(keys)), "array<string>").cast("array<binary>")
    steps = lit([2**bit for bit in range(len(keys).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return when(get(key_array, count + step - 1) < value, count + step).otherwise(
            count
        )

    return aggregate(steps, lit(0), advance)


class IndexPart:
    """Reads one part of the index, keeping only its block index and the most recently read block in memory."""

    def __init__(self, reader: RangeReader, index_location: dict) -> None:
        self._reader = reader
        self._blocks = json.loads(reader.read(index_location))
        self._first_keys = [block["key"].encode() for block in self._blocks]
        self._open_block, self._open_lines = -1, []

    def lines(self, prefix: bytes) -> Iterator[bytes]:
        """Yield the lines that start with ``prefix``."""
        first_block_id = max(bisect_left(self._first_keys, prefix) - 1, 0)
        for block_id in range(
            first_block_id, bisect_left(self._first_keys, prefix + _MAX_KEY_SENTINEL)
        ):
            lines = self._lines_of(block_id)
            yield from lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_KEY_SENTINEL
                )
            ]

    def _lines_of(self, block_id: int) -> list[bytes]:
        if block_id != self._open_block:
            self._open_lines = gzip.decompress(
                self._reader.read(self._blocks[block_id])
            ).splitlines()
            self._open_block = block_id
        return self._open_lines


def _extract_key(line: str) -> str:
    """Return a line's key including the trailing space, so that keys sort in the same order as their lines."""
    return line[: line.index(" ") + 1]
