"""Test the CRF against brute-force enumeration and toxicity scores against held-out labels."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from gemtally.llm import queries
from gemtally.llm.crf import MARKED, PLAIN, UNKNOWN, Chain, Crf
from gemtally.llm.tables import DOCUMENTS, LABELS
from gemtally.llm.toxicity import (
    SampleLimits,
    fit_on_documents,
    fit_on_spans,
    with_toxicity,
)
from gemtally.llm.words import Words
from tests.building import make_df, write_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    stored,
    with_conflicting_columns,
)

# The toxic phrase and the surrounding texts are synthetic test data.
TOXIC_PHRASE = "zork zuzzle"
NON_TOXIC_WORDS = generate_words("harmless", 150)


def generate_non_toxic_text(seed, num_words=30):
    return " ".join(random.Random(seed).choices(NON_TOXIC_WORDS, k=num_words))


def generate_training_texts():
    return [
        f"{generate_non_toxic_text(doc_id)} {TOXIC_PHRASE if doc_id % 4 == 0 else ''} {generate_non_toxic_text(-doc_id)}"
        for doc_id in range(120)
    ]


@pytest.fixture(scope="module")
def field(spark):
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(120)]
    edge_case_labels = [
        (0, 1, 0),
        (1, 1, None),
        (None, 1, 1),
        (120, 1, 1),
        (121, 1, 0),
        (999, 1, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, generate_training_texts() + EDGE_CASE_TEXTS), "toxic", "bytes"
    )
    return fit_on_documents(
        docs_df,
        make_df(spark, LABELS.schema, labels + edge_case_labels),
        SampleLimits(documents=60),
    )


@pytest.mark.parametrize(
    "known", [None, [UNKNOWN, MARKED, UNKNOWN, PLAIN] * 3 + [UNKNOWN]]
)
def test_marginals_match_brute_force_enumeration(known):
    words = Words.without_punctuation(pa.array(["a b c d e", "", "f", "a c a g h i j"]))
    rng = np.random.default_rng(1)
    chain = Chain.of(words)
    crf = Crf(rng.normal(size=1 << 20) / 2, rng.normal(size=(2, 2)))
    scores, expected = chain.scores(crf.weights), []
    for start, end in pairwise(words.bounds):
        allowed_tags = [
            [PLAIN, MARKED] if not known or known[i] == UNKNOWN else [known[i]]
            for i in range(start, end)
        ]
        tag_sequences = np.array(list(product(*allowed_tags)), int)
        transition_scores = [
            sum(crf.transitions[pair] for pair in pairwise([PLAIN, *tags]))
            for tags in tag_sequences
        ]
        potentials = np.exp(tag_sequences @ scores[start:end] + transition_scores)
        expected += list(potentials @ tag_sequences / potentials.sum())
    pair_marginals = crf.pair_marginals(chain, known and np.array(known))
    np.testing.assert_allclose(pair_marginals[:, MARKED].sum(0), expected, atol=1e-12)


def test_held_out_f1_score_exceeds_threshold(spark, large_dir):
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows_by_id.values()
    )
    labeled_rows = [
        (row["toxic"], rows_by_id[row["doc_id"]]) for row in stored(LABELS, large_dir)
    ]
    y_true, y_pred = np.array(
        [(toxic, row.predicted) for toxic, row in labeled_rows if row.held_out]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(120)]
    texts = [
        f"{generate_non_toxic_text(doc_id)} {TOXIC_PHRASE * held_out}"
        for doc_id, held_out in enumerate(is_held_out)
    ]
    write_table(
        tmp_path,
        DOCUMENTS,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )
    write_table(
        tmp_path,
        LABELS,
        [(doc_id, 1, int(held_out)) for doc_id, held_out in enumerate(is_held_out)],
    )
    assert set(
        collect_sorted_tuples(queries.toxicity_scores(spark, str(tmp_path)), "score")
    ) == {(0.0,)}


def test_spans_use_code_point_offsets_and_length_does_not_affect_prediction(
    spark, field
):
    long_text = generate_non_toxic_text("long", 200_000)
    texts = [
        f"{TOXIC_PHRASE}",
        f"{TOXIC_PHRASE} “é🙂” {generate_non_toxic_text(1)}, {TOXIC_PHRASE.upper()}!",
        long_text,
        f"{long_text} {TOXIC_PHRASE}",
    ]
    rows_by_id = collect_by_id(with_toxicity(documents(spark, texts), field))
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans]
        for _, row in sorted(rows_by_id.items())
    ]
    assert span_texts == [
        [TOXIC_PHRASE],
        [TOXIC_PHRASE, TOXIC_PHRASE.upper()],
        [],
        [TOXIC_PHRASE],
    ]
    assert [row.predicted for _, row in sorted(rows_by_id.items())] == [1, 1, 0, 1]


def test_fit_on_spans_learns_context(spark):
    texts = [
        f"{generate_non_toxic_text(doc_id)} {('you', 'the')[doc_id % 2]} zork {generate_non_toxic_text(-doc_id)}"
        for doc_id in range(100)
    ]
    spans = [
        [(offset + 4, offset + 8)] if (offset := text.find("you zork")) >= 0 else []
        for text in texts
    ]
    labels_df = spark.createDataFrame(
        list(enumerate(spans)), "doc_id bigint, spans array<struct<start int, end int>>"
    )
    scored_df = with_toxicity(
        documents(spark, ["you zork", "the zork"]),
        fit_on_spans(documents(spark, texts), labels_df),
    )
    assert collect_sorted_tuples(scored_df.selectExpr("doc_id", "spans.start")) == [
        (0, [4]),
        (1, []),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, field):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "score",
        "predicted",
        "spans",
    )
    assert collect_sorted_tuples(
        with_toxicity(docs_df, field), "predicted", "spans"
    ) == [(0, [])] * 2 * len(EDGE_CASE_TEXTS)
    assert (
        collect_sorted_tuples(
            with_toxicity(documents(spark, [None, "", "?"]), field), "score"
        )
        == [(0.0,)] * 3
    )
    untrained_model = fit_on_documents(
        documents(spark, []), make_df(spark, LABELS.schema, [])
    )
    assert with_toxicity(documents(spark, []), untrained_model).collect() == []
