"""Token ids packed into a binary column, and tokenization with a ``tokenizers`` definition file.

Sequences are packed as little-endian unsigned 32-bit integers, which is the format training code reads and
lets Spark compute lengths and hashes without a Python UDF.
"""

import os
from functools import lru_cache
from itertools import filterfalse, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, octet_length, regexp_replace
from tokenizers import Tokenizer

from gemtally.functions.columns import ColumnOrName
from gemtally.llm.tasks import clean_text, map_chunks
from gemtally.llm.words import Words

ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 200
_SEPARATOR = " ` "
_STOP_AFTER_LETTER = r"[.,](?<=[A-Za-z].)"


def ids_or_empty(ids: ColumnOrName) -> Column:
    return coalesce(ids, lit(b""))


def token_count(ids: ColumnOrName) -> Column:
    return (octet_length(ids_or_empty(ids)) / ID_TYPE.itemsize).cast("long")


def unpack_ids(ids: ColumnOrName) -> Column:
    """Unpack token ids into an integer array. Null gives an empty array."""

    def unpack(sequences: pa.Array) -> pa.Array:
        arrays = [
            np.frombuffer(sequence, ID_TYPE).astype(np.int64)
            for sequence in sequences.to_pylist()
        ]
        return pa.array(arrays, pa.list_(pa.int64()))

    return map_chunks(ids_or_empty(ids), unpack, "array<bigint>")


def tokenized(
    text: ColumnOrName,
    tokenizer_path: str,
    eos_id: int | None = None,
    by_word: bool = False,
) -> Column:
    """Encode ``text`` as packed ids, without truncation or special tokens, and append ``eos_id`` if given.

    Null is treated as an empty string. Set ``by_word`` only for a tokenizer that drops whitespace, never merges
    across it, and never merges a letter with a following full stop or comma. The ids are the same, but each
    worker then caches them per word and calls the tokenizer only on cache misses.
    """
    definition = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([] if eos_id is None else [eos_id], ID_TYPE).tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(definition.value)
        sequences = encoder.by_word(texts) if by_word else encoder.whole(texts)
        return pa.array([sequence + eos_bytes for sequence in sequences], pa.binary())

    text = (
        regexp_replace(clean_text(text), _STOP_AFTER_LETTER, " $0")
        if by_word
        else clean_text(text)
    )
    return map_chunks(text, encode, "binary")


class _Encoder:
    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def whole(self, texts: pa.Array) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so evict the newest quarter.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        words = Words.between_spaces(texts, keep_case=True)
        uncached = list(filterfalse(self._known.__contains__, words.vocabulary))
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            batch = uncached[start : start + _WORDS_PER_CALL]
            self._known.update(
                zip(batch, self._each([word.decode() for word in batch]), strict=True)
            )
        encoded = pa.array(
            list(map(self._known.__getitem__, words.vocabulary)), pa.binary()
        ).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), encoded), b""
        ).to_pylist()

    def _each(self, words: list[str]) -> list[bytes]:
        """Return each word's packed ids, encoding all words in one call unless the separator id is ambiguous."""
        separator_ids = self._ids(_SEPARATOR)
        ids = self._ids(_SEPARATOR.join(words))
        splits = np.flatnonzero(np.isin(ids, separator_ids)).tolist()
        if len(separator_ids) != 1 or len(splits) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed, itemsize = ids.tobytes(), ID_TYPE.itemsize
        return [
            packed[(split + 1) * itemsize : end * itemsize]
            for split, end in pairwise([-1, *splits, len(ids)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker process's cached encoder, which is reused across tasks."""
    return _Encoder(definition)
