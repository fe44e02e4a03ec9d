"""Vectorized tokenization and word shingling for batches of texts, backed by flat NumPy arrays."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_PUNCTUATION = np.frombuffer(
    (string.whitespace + string.punctuation).encode(), np.uint8
)
_IS_WORD_BYTE = ~np.isin(np.arange(256), _PUNCTUATION)
# UTF-8 prefixes (all but the last byte) of Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = (b"\xc2", b"\xe2\x80", b"\xe3\x80")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit values so that the low bits depend on all input bits."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _GOLDEN_RATIO
    return mixed ^ (mixed >> np.uint64(29))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    parent_indices: np.ndarray, num_lists: int, **fields: object
) -> pa.Array:
    """Build ``num_lists`` Arrow lists of structs, assigning struct ``i`` to list ``parent_indices[i]``.

    ``parent_indices`` must be sorted.
    """
    offsets = pa.array(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, to_struct_array(**fields))


def to_struct_array(**fields: object) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Lists:
    """A ragged array with one list of 64-bit hashes per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.values[self.bounds[place] : self.bounds[place + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def as_sets(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first_occurrence = np.ones(len(values), bool)
        is_first_occurrence[1:] = values[1:] != values[:-1]
        is_first_occurrence[self.bounds[:-1][self.sizes > 0]] = True
        return Lists(
            values[is_first_occurrence],
            sizes_to_offsets(is_first_occurrence)[self.bounds],
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values.view(np.int64)
        )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    Text ``i`` contains the words ``bounds[i]:bounds[i + 1]`` and starts at ``data[text_starts[i]]``.
    Word ``j`` is ``vocabulary[codes[j]]`` and spans ``data[starts[j]:ends[j]]``.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, keep_case: bool = False) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z unless ``keep_case`` is set."""
        normalize_case = (lambda words: words) if keep_case else pc.ascii_lower
        return cls._split(
            texts,
            lambda data: (data != 0x20) & ((data < 0x09) | (data > 0x0D)),
            normalize_case,
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Tokenize on whitespace and punctuation, lowercasing all letters."""
        return cls._split(texts, _word_byte_mask, pc.utf8_lower)

    @classmethod
    def _split(
        cls, texts: pa.Array, is_word_byte: Callable, normalize_case: Callable
    ) -> "Words":
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        text_starts = sizes_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        buffer = terminated_texts.buffers()[2] or pa.py_buffer(b"")
        data = np.frombuffer(buffer, np.uint8, text_starts[-1])
        word_boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        delimiters_and_words = pa.LargeStringArray.from_buffers(
            len(word_boundaries), pa.py_buffer(np.append(0, word_boundaries)), buffer
        )
        encoded = delimiters_and_words.take(
            np.arange(1, len(word_boundaries), 2)
        ).dictionary_encode()
        vocabulary = (
            normalize_case(encoded.dictionary)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        bounds = np.searchsorted(starts, text_starts)
        return cls(
            vocabulary,
            encoded.indices.to_numpy(),
            bounds,
            data,
            starts,
            ends,
            text_starts,
        )

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return Lists(self.codes, self.bounds).owners

    @property
    def opens_text(self) -> np.ndarray:
        """A boolean mask marking the first word of each text."""
        is_first_word = np.zeros(len(self.codes) + 1, bool)
        is_first_word[self.bounds] = True
        return is_first_word[:-1]

    def character_offsets(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets relative to the start of each text."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 0b10)
        base_offsets = self.text_starts[
            np.searchsorted(self.text_starts, byte_offsets, "right") - 1
        ]
        return (
            byte_offsets
            - base_offsets
            - (
                np.searchsorted(continuation_offsets, byte_offsets)
                - np.searchsorted(continuation_offsets, base_offsets)
            )
        )

    def shingles(self, shingle_size: int) -> Lists:
        """Hash every shingle of ``shingle_size`` consecutive words, in order.

        A text with fewer words yields one shingle, and an empty text yields none.
        """
        word_hashes = self.vocabulary_hashes[self.codes]
        word_counts = np.diff(self.bounds)
        remaining_words = np.repeat(self.bounds[1:], word_counts) - np.arange(
            len(word_hashes)
        )
        shingle_hashes = word_hashes.copy()
        for shift in range(1, shingle_size):
            np.copyto(
                shingle_hashes[:-shift],
                shingle_hashes[:-shift] * _GOLDEN_RATIO + word_hashes[shift:],
                where=remaining_words[:-shift] > shift,
            )
        is_complete = remaining_words >= np.repeat(
            np.minimum(word_counts, shingle_size), word_counts
        )
        return Lists(
            mix_hashes(shingle_hashes[is_complete]),
            sizes_to_offsets(
                np.maximum(word_counts - shingle_size + 1, word_counts > 0)
            ),
        )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = _IS_WORD_BYTE.take(data)
    for prefix in _WIDE_PUNCTUATION:
        offsets = np.flatnonzero(data == prefix[0])
        offsets = offsets[data[offsets + len(prefix) - 1] == prefix[-1]]
        mask[offsets[:, None] + np.arange(len(prefix) + 1)] = False
    return mask


class HashLookup:
    """Looks up well-mixed 64-bit hashes in ``keys``. A bitmap prefilter rejects most misses before the binary search."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._mask = (1 << max(16, len(keys).bit_length() + 4)) - 1
        self._is_taken = np.zeros(self._mask + 1, bool)
        self._is_taken[keys.view(np.int64) & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all index pairs ``(i, j)`` where ``hashes[i] == keys[j]``, as two arrays ordered by ``i``."""
        candidate_indices = np.flatnonzero(
            self._is_taken.take(hashes.view(np.int64) & self._mask)
        )
        starts, ends = (
            np.searchsorted(self._keys, hashes[candidate_indices], side)
            for side in ("left", "right")
        )
        match_counts = ends - starts
        match_indices = np.repeat(
            starts - sizes_to_offsets(match_counts)[:-1], match_counts
        ) + np.arange(match_counts.sum())
        return np.repeat(candidate_indices, match_counts), self._order[match_indices]
