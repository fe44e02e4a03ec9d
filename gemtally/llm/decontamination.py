"""Benchmark contamination detection using size-partitioned MinHash containment search.

Plain MinHash can't detect a short item in a long document, because their Jaccard similarity is tiny. As in
LSH Ensemble (Zhu et al., 2016), the indexed sets are therefore partitioned by size, and each partition
converts the containment threshold into its own collision probability.

A partition holds items with ``q`` to ``2q - 1`` shingles and scans a document in windows of ``2q``.
For one hash function, an item's minimum-hash shingle is in the document with probability equal to their
containment, and is then also the minimum of its window with probability at least 1/3. This holds for any
document length and however the item is scattered in it, so a few dozen hash functions suffice. Every
collision is verified against the exact fraction of the item's shingles present in the full document.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from gemtally.functions.columns import record
from gemtally.llm.frames import with_struct_fields
from gemtally.llm.minhash import compute_signatures
from gemtally.llm.tasks import clean_text, map_chunks
from gemtally.llm.words import HashLookup, Lists, Words, sizes_to_offsets, to_list_array
from gemtally.storage import Workspace, materialize

INDEX_BYTES = 64 << 20

_MATCHES_SCHEMA = "array<struct<item_id bigint, item_shingles bigint, shared_shingles bigint, containment double>>"
# Approximate size of one item's MinHash signature in the index.
_SKETCH_BYTES = 2_000


@dataclass(frozen=True)
class Containment:
    """A document contains an item if it has at least ``percent`` of the item's ``shingle_words``-word shingles.

    ``miss_chance`` is the maximum false-negative probability for such a pair.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"{self} needs positive settings, at most 100 percent and a chance below 1"
            )


def with_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    containment: Containment = Containment(),
    text_column: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add a ``matches`` column listing the ``items`` (``item_id``, ``text``) each document contains, sorted by id.

    The corpus is not shuffled. The items are sized, indexed in blocks of about ``index_bytes`` and
    broadcast, and every full text is searched against every block. The documents are materialized between
    blocks, so a task holds only one block regardless of the benchmark size.

    Case and punctuation are ignored. An item shorter than one shingle must appear in full. Documents and items
    that are null or have no words never match, and empty ``items`` give no matches. Duplicate documents get
    the same result and item rows are deduplicated. An existing ``matches`` column is replaced.
    """

    def append_matches(matched_df: DataFrame, match_expr: Column) -> DataFrame:
        return with_struct_fields(
            matched_df, record(matches=sort_array(concat("matches", match_expr)))
        )

    first_expr, *remaining_exprs = _build_match_columns(
        text_column, items, containment, index_bytes
    )
    matched_df = with_struct_fields(docs, record(matches=sort_array(first_expr)))
    if not remaining_exprs:
        return matched_df
    with Workspace(docs.sparkSession, "benchmark-matches") as workspace:
        matched_df = workspace.store(matched_df)
        for match_expr in remaining_exprs[:-1]:
            matched_df = workspace.replace(
                matched_df, append_matches(matched_df, match_expr)
            )
        return materialize(
            append_matches(matched_df, remaining_exprs[-1]), "benchmark-matches"
        )


def contaminated_pairs(
    docs: DataFrame,
    items: DataFrame,
    containment: Containment = Containment(),
    id_column: str = "doc_id",
    text_column: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document-item match, with ``item_shingles``, ``shared_shingles`` and ``containment``.

    Finds the same pairs as ``with_benchmark_matches``, but with one scan per block and no materialization.
    """
    texts = docs.select(id_column, text_column)
    match_exprs = _build_match_columns(text_column, items, containment, index_bytes)
    scans = (
        with_struct_fields(texts, record(matches=expr)).select(
            id_column, inline("matches")
        )
        for expr in match_exprs
    )
    return reduce(DataFrame.union, scans)


def _build_match_columns(
    text_column: str, items: DataFrame, containment: Containment, index_bytes: int
) -> list[Column]:
    """Build one match expression per block of items. There is always at least one block."""
    items = items.select(
        col("item_id").cast("long"), clean_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items.select(
            F.sum(2 * octet_length("text").cast("long") + _SKETCH_BYTES)
        ).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / index_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [
        _matches(text_column, items.filter(block_id == i), containment)
        for i in range(num_blocks)
    ]


def _matches(text_column: str, items: DataFrame, containment: Containment) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        ItemIndex(items.toArrow(), containment)
    )
    return map_chunks(
        clean_text(text_column),
        lambda texts: index.value.search(texts),
        _MATCHES_SCHEMA,
    )


class SizePartition:
    """The MinHash index of the items with ``least`` to ``2 * least - 1`` shingles of ``width`` words."""

    def __init__(
        self,
        sets: Lists,
        items: np.ndarray,
        width: int,
        least: int,
        containment: Containment,
    ) -> None:
        self.width = width
        self._items = items
        self._window = 2 * least
        collision_prob = containment.percent / 100 * least / (least + self._window - 1)
        self._functions = math.ceil(
            math.log(containment.miss_chance) / math.log(1 - collision_prob)
        )
        shingles = np.concatenate([sets[item] for item in items])
        self._minima = HashLookup(
            compute_signatures(
                shingles, sizes_to_offsets(sets.sizes[items])[:-1], self._functions
            ).ravel("F")
        )

    def candidates(self, shingles: Lists) -> np.ndarray:
        """Return the distinct ``(text, item)`` pairs where a window of the text and the item share a MinHash value."""
        window_counts = -(-shingles.sizes // self._window)
        texts = np.repeat(np.arange(len(shingles)), window_counts)
        starts = (
            shingles.bounds[texts]
            + (np.arange(len(texts)) - sizes_to_offsets(window_counts)[texts])
            * self._window
        )
        text_hits, item_hits = self._minima.find(
            compute_signatures(shingles.values, starts, self._functions).ravel("F")
        )
        pairs = np.column_stack(
            [
                texts[text_hits % max(len(texts), 1)],
                self._items[item_hits % len(self._items)],
            ]
        )
        return np.unique(pairs, axis=0)


class ItemIndex:
    """Index of one block of benchmark items: their size partitions, plus full shingle sets for exact verification."""

    def __init__(self, items: pa.Table, containment: Containment) -> None:
        words = Words.without_punctuation(items["text"].combine_chunks())
        self._ids = items["item_id"].combine_chunks()
        self._percent = containment.percent
        self._sets = words.shingles(containment.shingle_words).as_sets()
        widths = np.minimum(np.diff(words.bounds), containment.shingle_words)
        min_sizes = 2 ** np.log2(np.maximum(self._sets.sizes, 1)).astype(int)
        self._partitions = [
            SizePartition(
                self._sets,
                np.flatnonzero((widths == width) & (min_sizes == size)),
                width,
                size,
                containment,
            )
            for width, size in sorted(set(zip(widths.tolist(), min_sizes.tolist())))
            if width > 0
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of items contained in each text."""
        words = Words.without_punctuation(texts)
        shingles = {
            width: words.shingles(width)
            for width in {partition.width for partition in self._partitions}
        }
        scored_pairs = [np.empty((0, 3), np.int64)]
        for partition in self._partitions:
            candidates = partition.candidates(shingles[partition.width])
            scored_pairs.append(
                np.column_stack(
                    [candidates, self._overlaps(candidates, shingles[partition.width])]
                )
            )
        text_indices, item_indices, overlaps = np.unique(
            np.concatenate(scored_pairs), axis=0
        ).T
        sizes = self._sets.sizes[item_indices]
        is_match = 100 * overlaps >= self._percent * sizes
        return to_list_array(
            text_indices[is_match],
            len(texts),
            item_id=self._ids.take(item_indices[is_match]),
            item_shingles=sizes[is_match],
            shared_shingles=overlaps[is_match],
            containment=overlaps[is_match] / sizes[is_match],
        )

    def _overlaps(self, candidates: np.ndarray, shingles: Lists) -> np.ndarray:
        """Count each candidate item's shingles that occur in the full text. Expects candidates sorted by text."""
        overlaps = np.zeros(len(candidates), np.int64)
        cached_text_idx = None
        text_shingles = None
        for i, (text_idx, item_idx) in enumerate(candidates.tolist()):
            if text_idx != cached_text_idx:
                cached_text_idx = text_idx
                text_shingles = np.sort(shingles[text_idx])
            item_set = self._sets[item_idx]
            overlaps[i] = np.count_nonzero(
                text_shingles.take(
                    np.searchsorted(text_shingles, item_set), mode="clip"
                )
                == item_set
            )
        return overlaps
