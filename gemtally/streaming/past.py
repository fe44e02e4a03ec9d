"""The full batch history of an output, for jobs whose state never expires."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gemtally.functions.columns import ColumnOrName
from gemtally.settings import COMPACT_BATCHES
from gemtally.storage import OwnFiles, SharedPath
from gemtally.streaming.run import StreamRun

_NUM_BUCKETS = 16_384


class BatchHistory:
    """The earlier batches of one of a run's outputs, with size-tiered compaction.

    Every few batches are compacted into a segment, every few segments into a larger one, and so on, so a row
    is rewritten a logarithmic number of times. ``merge_fn`` may reduce the rows during compaction. Segments are
    sorted by a hash bucket of ``keys``, which lets Parquet skip the buckets that a batch does not need.
    """

    def __init__(
        self,
        run: StreamRun,
        output: str,
        keys: Sequence[ColumnOrName],
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self._output = run.folder / output
        self._copies = run.state / "past" / output
        self._fold = merge_fn
        self._bucket = pmod(xxhash64(*keys), lit(_NUM_BUCKETS))
        self._own = OwnFiles()
        self._superseded: list[SharedPath] = []

    def before(self, batch_id: int, near: DataFrame | None = None) -> DataFrame:
        """Read the batches before ``batch_id``, which must be at least 1. Keys absent from ``near`` may be pruned."""
        return self._read(*self._folders(0, batch_id), near)

    def compact(self, batch_id: int) -> None:
        """Compact the largest tier that is complete at the start of ``batch_id``."""
        merge_factor = max(2, COMPACT_BATCHES.get(self._output.spark))
        tier_size = 1
        while batch_id and batch_id % (tier_size * merge_factor) == 0:
            tier_size *= merge_factor
        segment_dir = self._copies / f"{batch_id - tier_size}-{batch_id}"
        if tier_size == 1 or (segment_dir / "_complete").exists():
            return
        segment_dirs, batch_dirs = self._folders(batch_id - tier_size, batch_id)
        compacted = self._fold(self._read(segment_dirs, batch_dirs)).withColumn(
            "_bucket", self._bucket
        )
        compacted.orderBy("_bucket", F.hash(*compacted.columns)).write.mode(
            "overwrite"
        ).parquet(segment_dir.uri)
        (segment_dir / "_complete").write_text("")
        self._own.add(segment_dir)
        # Keep superseded segments until the next compaction, since in-flight reads may still need them.
        for superseded_dir in self._superseded:
            self._own.retire(superseded_dir)
        self._superseded = segment_dirs

    def _folders(
        self, start_id: int, end_id: int
    ) -> tuple[list[SharedPath], list[SharedPath]]:
        """Return the fewest segment and batch directories that cover the batch range ``[start_id, end_id)``."""
        segment_ranges = sorted(
            tuple(map(int, marker.parent.name.split("-")))
            for marker in self._copies.glob("*-*/_complete")
        )
        end_by_start = {start: stop for start, stop in segment_ranges if stop <= end_id}
        segment_dirs = []
        batch_dirs = []
        while start_id < end_id:
            if start_id in end_by_start:
                segment_dirs.append(
                    self._copies / f"{start_id}-{end_by_start[start_id]}"
                )
            elif (batch_dir := self._output / f"batch_id={start_id}").exists():
                batch_dirs.append(batch_dir)
            start_id = end_by_start.get(start_id, start_id + 1)
        return segment_dirs, batch_dirs

    @cached_property
    def _schema(self) -> StructType:
        return self._output.spark.read.parquet((self._output / "batch_id=0").uri).schema

    def _read(
        self,
        segment_dirs: list[SharedPath],
        batch_dirs: list[SharedPath],
        near: DataFrame | None = None,
    ) -> DataFrame:
        spark = self._output.spark
        uncompacted = spark.read.schema(self._schema).parquet(
            *(batch_dir.uri for batch_dir in batch_dirs)
        )
        if not segment_dirs:
            return uncompacted
        compacted = spark.read.parquet(
            *(segment_dir.uri for segment_dir in segment_dirs)
        )
        if near is not None:
            required_buckets = [
                bucket for (bucket,) in near.select(self._bucket).distinct().collect()
            ]
            compacted = compacted.filter(
                f"_bucket IN ({', '.join(map(str, required_buckets)) or -1})"
            )
        return uncompacted.unionByName(compacted.drop("_bucket"))
