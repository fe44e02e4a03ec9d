"""Helpers for running this package's Python code in Spark tasks, on size-bounded chunks of Arrow data."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gemtally.functions.columns import ColumnOrName, as_column
from gemtally.shipping import ship_library

# Approximate bytes of text that a task processes at a time; a longer text gets its own chunk.
CHUNK_BYTES = 1 << 20


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes`` from a string or binary array without nulls."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy() + 1, dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(values)]):
        yield values.slice(start, end - start)


def clean_text(text: ColumnOrName) -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_chunks(
    values: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` chunk by chunk in an Arrow UDF, with one result per value. Other columns stay in the JVM."""
    ship_library(SparkSession.active())

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch))

    return arrow_udf(process_batches, return_type)(values)


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, for record-by-record file I/O."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            chunk_rows = max(1, batch.num_rows * CHUNK_BYTES // (batch.nbytes + 1))
            for start in range(0, batch.num_rows, chunk_rows):
                yield from batch.slice(start, chunk_rows).to_pylist()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(iter_records(batches)):
            buffer.append(result)
            buffer_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 8
                for value in result.values()
            )
            if buffer_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
