"""Tumbling time windows and user-defined calculations over all rows of a window."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lag, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gemtally.functions.columns import ColumnOrName
from gemtally.functions.times import (
    MILLISECOND,
    WINDOW_SECONDS,
    floor_time,
    micros,
    shift_time,
)
from gemtally.shipping import ship_library

# Takes the windowed rows and the grouping columns; returns the results for all groups.
WindowCalculation = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class TumblingWindow:
    """Half-open windows of ``size_s`` seconds on column ``time``, offset from the epoch by ``offset_s``.

    The offset may be negative or larger than the size. Set ``time`` to an arrival timestamp for
    processing-time windows, or to a device timestamp for event-time windows.
    """

    size_s: float = WINDOW_SECONDS
    offset_s: float = 0
    time: ColumnOrName = "process_time"

    def __post_init__(self) -> None:
        if micros(self.size_s) <= 0:
            raise ValueError(f"a window must have a positive size, not {self.size_s}")

    @property
    def start(self) -> Column:
        return floor_time(self.time, self.size_s, self.offset_s)

    @property
    def end(self) -> Column:
        return shift_time(self.start, self.size_s)


def tumble(df: DataFrame, window: TumblingWindow) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``window_time`` (the window's last millisecond)."""
    window_time = shift_time(window.end, -MILLISECOND)
    return df.withColumns(
        {
            "window_start": window.start,
            "window_end": window.end,
            "window_time": window_time,
        }
    )


def apply_per_window(
    df: DataFrame,
    keys: Sequence[str],
    window: TumblingWindow,
    calculation: WindowCalculation,
) -> DataFrame:
    """Run ``calculation`` over the rows of each key and window.

    The calculation receives all groups in one DataFrame, so it can distribute a large window across
    tasks. Use ``pandas_calculation`` to adapt a function that must process a window's rows sequentially.
    """
    return calculation(tumble(df, window), [*keys, "window_start"])


def pandas_calculation(
    func: Callable[[Iterator[pd.DataFrame]], Iterable[dict]],
    schema: str,
    order: Sequence[str] = (),
) -> WindowCalculation:
    """Build a calculation that streams each group through ``func`` in chunks, sorted by ``order``.

    ``func`` returns rows matching ``schema``, and the grouping columns are added to them. Spark sorts on
    disk and passes one Arrow batch at a time, so memory use depends on the state that ``func`` retains
    rather than on group size. Each group still runs in a single task.
    """

    def calculation(df: DataFrame, group_cols: list[str]) -> DataFrame:
        ship_library(df.sparkSession)
        result_schema = StructType(
            [*df.select(*group_cols).schema, *StructType.fromDDL(schema)]
        )
        arrow_schema = to_arrow_schema(result_schema)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunks in groupby(
                _split_batches_by_group(batches, group_cols), itemgetter(0)
            ):
                _, key, first_chunk = next(chunks)
                results = func(chain([first_chunk], map(itemgetter(2), chunks)))
                yield pa.RecordBatch.from_pylist(
                    [key | result for result in results], arrow_schema
                )

        is_group_start = lag(lit(False), default=True).over(
            Window.partitionBy(*group_cols).orderBy(*order or group_cols)
        )
        return df.withColumn("_opens_group", is_group_start).mapInArrow(
            process_partition, result_schema
        )

    return calculation


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: list[str]
) -> Iterator[tuple[int, dict, pd.DataFrame]]:
    """Split sorted batches at group boundaries, yielding the group number, key and rows of each chunk."""
    group_number = 0
    for batch in batches:
        is_group_start = batch["_opens_group"].to_numpy(zero_copy_only=False)
        keys = batch.select(group_cols)
        pdf = batch.drop_columns("_opens_group").to_pandas()
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(is_group_start), len(pdf)})
        ):
            group_number += int(is_group_start[start])
            yield group_number, keys.slice(start, 1).to_pylist()[0], pdf.iloc[start:end]
