"""Out-of-order arrival metrics, computed by a sequential scan over every row in a window."""

from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gemtally.operators.windows import pandas_calculation

_BRUTE_FORCE_THRESHOLD = 256


def event_disorder(records: DataFrame, group: list[str]) -> DataFrame:
    """Count ``purchases``, event-time ``inversions`` and ``displaced`` records per group of decoded purchase lines."""
    order_by = ["ingest_ts", "line_id"]
    schema = "purchases bigint, inversions bigint, displaced bigint"
    return pandas_calculation(_measure_disorder, schema, order_by)(
        records.select(*dict.fromkeys([*group, *order_by, "event_s"])), group
    )


def _measure_disorder(parts: Iterator[pd.DataFrame]) -> Iterator[dict]:
    """Compute the out-of-order metrics for one group, buffering eight bytes per purchase.

    Displaced records are those outside the longest non-decreasing subsequence of event times.
    ``min_tails[n]`` is the smallest event time that ends a non-decreasing subsequence of length n + 1.
    """
    event_times, min_tails = array("d"), array("d")
    for batch in parts:
        for event_time in batch["event_s"].tolist():
            event_times.append(event_time)
            length = bisect_right(min_tails, event_time)
            min_tails[length : length + 1] = array("d", [event_time])
    displaced_count = len(event_times) - len(min_tails)
    yield {
        "purchases": len(event_times),
        "inversions": _count_inversions(np.array(event_times)),
        "displaced": displaced_count,
    }


def _count_inversions(event_times: np.ndarray) -> int:
    """Count inversions (pairs whose first time is greater) while merge-sorting ``event_times`` in place."""
    if len(event_times) <= _BRUTE_FORCE_THRESHOLD:
        count = np.triu(event_times[:, None] > event_times).sum()
    else:
        left, right = np.array_split(event_times, 2)
        count = _count_inversions(left) + _count_inversions(right)
        count += (len(left) - np.searchsorted(left, right, "right")).sum()
    event_times.sort(kind="stable")
    return int(count)
