"""Tests for byte-level BPE: parity with tiktoken and the algebraic properties that tree reduction requires."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gemtally.llm import queries
from gemtally.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary, parse_ranks
from gemtally.llm.tables import DOCUMENTS, tokenizer_file
from gemtally.llm.token_ids import unpack_ids
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    stored,
    with_conflicting_columns,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
SYLLABLES = ["a", "aa", "the", "ing", "0", "00", "-", "=", " ", "\n", "'s", "é", "語"]
MERGEABLE_TEXT_STRATEGY = st.lists(st.sampled_from(SYLLABLES)).map("".join)


def library(name):
    ranks = parse_ranks(Path(tokenizer_file(name)).read_bytes())
    return Vocabulary(ranks), tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(
    scope="module", params=[queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def both(request):
    return library(request.param)


@HYPOTHESIS_SETTINGS
@given(text=st.text() | MERGEABLE_TEXT_STRATEGY)
def test_encoding_matches_tiktoken_and_round_trips(both, text):
    vocabulary, encoding = both
    assert vocabulary.encode(text) == packed(encoding.encode_ordinary(text))
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


@HYPOTHESIS_SETTINGS
@given(
    parts=st.tuples(
        MERGEABLE_TEXT_STRATEGY, MERGEABLE_TEXT_STRATEGY, MERGEABLE_TEXT_STRATEGY
    )
)
def test_join_satisfies_monoid_laws_and_matches_merge(both, parts):
    join, merge = both[0].join, both[0].merge
    a, b, c = (merge(part.encode()) for part in parts)
    assert join(join(a, b), c) == join(a, join(b, c)) == merge("".join(parts).encode())
    assert join((), a) == join(a, ()) == a


def test_join_window_expands_for_cascading_merges():
    # Each pair has merge priority over the next, so prepending one byte shifts every later token boundary.
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        bytes([i, i + 1]): 256 + i for i in range(200)
    }
    vocabulary = Vocabulary(ranks)
    data = bytes(range(201))
    assert (
        vocabulary.join((data[:1],), vocabulary.merge(data[1:]))
        == vocabulary.reduce(data)
        == vocabulary.merge(data)
    )


@pytest.mark.parametrize("alphabet", ["a", "ab", "0123456789", " ", "-=", "漢字かな"])
def test_long_pretoken_matches_tiktoken(both, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_001))
    assert both[0].encode(text) == packed(both[1].encode_ordinary(text))


@pytest.mark.parametrize("seed", range(3))
def test_splitting_long_text_preserves_encoding(both, seed):
    text = "".join(random.Random(seed).choices(SYLLABLES, k=400_000))
    assert both[0].encode(text) == packed(both[1].encode_ordinary(text))


@pytest.mark.parametrize("unit", ["0", "=", "ha", "—", "abc"])
@pytest.mark.parametrize("lead", ["", " "])
def test_long_repeated_sequence_matches_tiktoken(both, unit, lead):
    text = lead + unit * 10_001
    assert both[0].encode(text) == packed(both[1].encode_ordinary(text))


def test_long_repeated_sequence_has_bounded_merge_cost():
    merge_sizes = []

    class SpyVocabulary(Vocabulary):
        def merge(self, data):
            merge_sizes.append(len(data))
            return super().merge(data)

    vocabulary = SpyVocabulary(
        parse_ranks(Path(tokenizer_file(queries.BYTE_RANKS)).read_bytes())
    )
    text = "0" * 100_001
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()
    assert sum(merge_sizes) < 10 * len(text)


def test_query_digests_match_tiktoken(spark, medium_dir):
    encoding = library(queries.BYTE_RANKS)[1]
    expected = []
    for row in stored(DOCUMENTS, medium_dir):
        ids = encoding.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (packed(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(
        queries.byte_pair_round_trip(spark, medium_dir)
    ) == sorted(expected)


def test_handles_edge_cases_and_empty_input(spark):
    codec = BytePairCodec(spark, tokenizer_file(queries.BYTE_RANKS))
    encoding = library(queries.BYTE_RANKS)[1]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    ids = codec.encoded("text")
    columns = ["doc_id", unpack_ids(ids).alias("ids"), codec.decoded(ids).alias("back")]
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(
            with_conflicting_columns(documents(spark, texts), "ids").select(*columns)
        )
        == expected
    )
    assert documents(spark, []).select(*columns).collect() == []
