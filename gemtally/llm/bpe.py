"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: the empty sequence is the identity, and ``join`` combines the encodings of two byte
strings into the encoding of their concatenation. Each match of the split pattern is therefore encoded by
recursively splitting it down to a few bytes and joining the results. This takes roughly linear time even for
a multi-megabyte match, and lets different words reuse cached substrings. Across matches, joining is plain
concatenation, so long texts are first split at word boundaries, with only one chunk's matches in memory at a time.

Why ``join`` can stop early: a token sequence is the encoding of its bytes if and only if every adjacent pair
is the encoding of its own bytes, because the first merge across any boundary would also happen with those two
tokens alone. ``join`` re-encodes a window around the boundary. If the window's outermost tokens are unchanged,
every adjacent pair in the result is also adjacent in some encoding, so nothing outside the window can change.
"""

import base64
from collections.abc import Callable, Hashable
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from gemtally.functions.columns import ColumnOrName
from gemtally.llm.tasks import clean_text, map_chunks
from gemtally.llm.token_ids import ID_TYPE, ids_or_empty

# Pre-tokenization pattern that byte-level vocabularies expect: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split point: no match spans or looks across the boundary between a letter or digit and the whitespace after it.
_WORD_END = regex.compile(r"(?<=[\p{L}\p{N}])\s")

_LEAF_CHARACTERS = 1 << 16
_LEAF_BYTES = 6
# Up to this length, scanning all pairs for each merge is cheaper than maintaining a heap.
_SHORT_BYTES = 64
_LEAF_IDS = 1_024
_NO_RANK = 2**32

Tokens = tuple[bytes, ...]


class BytePairCodec:
    """Builds BPE column expressions from a rank file, which has a base64 token and its rank on each line.

    All are row-wise and need no shuffle, so duplicate rows, other columns and empty tables don't affect them.
    A custom ``pattern`` must also end a match wherever whitespace follows a letter or digit, as standard ones do.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = spark.sparkContext.broadcast(Path(ranks_path).read_bytes())
        self._pattern = pattern

    def encoded(self, text: ColumnOrName) -> Column:
        """Encode each full text as packed ids (see ``token_ids``), without special tokens. Null is treated as empty."""
        return self._each(clean_text(text), Vocabulary.encode)

    def decoded(self, ids: ColumnOrName) -> Column:
        """Decode packed ``ids`` to bytes. Null is treated as empty; an out-of-vocabulary id fails the job."""
        return self._each(ids_or_empty(ids), Vocabulary.decode)

    def encoded_and_decoded(self, text: ColumnOrName) -> Column:
        """Return a struct of the ``ids`` and their ``decoded`` bytes, using only one Python worker per task."""

        def round_trip(vocabulary: Vocabulary, value: str) -> dict:
            ids = vocabulary.encode(value)
            return {"ids": ids, "decoded": vocabulary.decode(ids)}

        return self._each(clean_text(text), round_trip, "ids binary, decoded binary")

    def _each(
        self, values: Column, convert: Callable, result_type: str = "binary"
    ) -> Column:
        def convert_chunk(chunk: pa.Array) -> pa.Array:
            vocabulary = _get_vocabulary(self._ranks.value, self._pattern)
            return pa.array([convert(vocabulary, value) for value in chunk.to_pylist()])

        return map_chunks(values, convert_chunk, result_type)


class Vocabulary:
    """Encodes and decodes individual texts within a task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._packed = {
            token: rank.to_bytes(ID_TYPE.itemsize, "little")
            for token, rank in ranks.items()
        }
        self._matches, self._merged = _BoundedCache(
            self._encode_match, 300_000
        ), _BoundedCache(self.merge, 100_000)
        # In a run such as 000..., a change propagates through a whole half, but the few distinct halves cache well.
        self._reduce_long = lru_cache(maxsize=256)(self.reduce)

    def encode(self, text: str) -> bytes:
        if len(text) > _LEAF_CHARACTERS and (
            boundary := _WORD_END.search(text, len(text) // 2)
        ):
            return self.encode(text[: boundary.start()]) + self.encode(
                text[boundary.start() :]
            )
        return b"".join(map(self._matches.__getitem__, self._pattern.findall(text)))

    def decode(self, packed_ids: bytes) -> bytes:
        return self._concatenated(np.frombuffer(packed_ids, ID_TYPE))

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        middle = len(data) // 2
        reduce_half = self.reduce if middle <= _SHORT_BYTES else self._reduce_long
        return self.join(reduce_half(data[:middle]), reduce_half(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two adjacent encodings, doubling the re-encoded window until both its end tokens are unchanged."""
        radius = 1
        while True:
            window = self._merged[b"".join(left[-radius:] + right[:radius])]
            is_left_stable = radius >= len(left) or window[0] == left[-radius]
            if is_left_stable and (
                radius >= len(right) or window[-1] == right[radius - 1]
            ):
                return left[:-radius] + window + right[radius:]
            radius *= 2

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window with standard BPE: repeatedly merge the leftmost lowest-rank pair."""
        if len(data) > _SHORT_BYTES:
            return self._merge_long(data)
        get_rank = self._ranks.get
        tokens = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(left + right, _NO_RANK) for left, right in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) != _NO_RANK:
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [self._tokens[min_rank]]
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], _NO_RANK)
            if i < len(ranks):
                ranks[i] = get_rank(tokens[i] + tokens[i + 1], _NO_RANK)
        return tuple(tokens)

    def _merge_long(self, data: bytes) -> Tokens:
        """Apply BPE merges using a heap. ``ends`` maps a token's start offset to its end; ``starts`` is the inverse."""
        ends = [*range(1, len(data) + 1), 0]
        starts = list(range(-1, len(data)))
        heap = []

        def push_candidate(start: int, end: int) -> None:
            if (
                0 <= start < end
                and (rank := self._ranks.get(data[start:end])) is not None
            ):
                heappush(heap, (rank, start, end))

        for start in range(len(data) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heappop(heap)
            if (boundary := ends[start]) and ends[boundary] == end:
                ends[start], ends[boundary], starts[end] = end, 0, start
                push_candidate(starts[start], end)
                push_candidate(start, ends[end])
        return tuple(data[start:end] for start, end in enumerate(ends) if end)

    def _encode_match(self, match: str) -> bytes:
        """Encode one match. A match in the vocabulary maps directly to its token, even if no merges produce it."""
        data = match.encode()
        return self._packed.get(data) or b"".join(
            map(self._packed.__getitem__, self.reduce(data))
        )

    def _concatenated(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self._concatenated(ids[:middle]) + self._concatenated(ids[middle:])


class _BoundedCache(dict):
    """Caches up to ``most`` results for short keys. Evicts the newest entries, since frequent keys appear early."""

    def __init__(self, compute: Callable, most: int) -> None:
        super().__init__()
        self._compute, self._most = compute, most

    def __missing__(self, key: Hashable) -> object:
        result = self._compute(key)
        if len(key) <= _SHORT_BYTES:
            if len(self) >= self._most:
                for _ in range(self._most // 4):
                    self.popitem()
            self[key] = result
        return result


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _get_vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    """Return the vocabulary, cached per worker process and reused across tasks."""
    return Vocabulary(parse_ranks(rank_file), pattern)
