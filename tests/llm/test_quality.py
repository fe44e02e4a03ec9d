"""Tests for quality metrics against a Python reference, and for predictions against held-out labels."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from gemtally.llm import queries
from gemtally.llm.quality import LikelihoodRatio, QualityRules, with_quality
from gemtally.llm.tables import DOCUMENTS, LABELS
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    stored,
    generate_text,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL = LikelihoodRatio((0.0,))


def measured(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_query_matches_reference_without_python_udfs_or_shuffles(
    spark, medium_dir, capsys
):
    result_df = queries.quality_verdicts(spark, medium_dir)
    expected = sorted(
        measured(row["doc_id"], row["text"]) for row in stored(DOCUMENTS, medium_dir)
    )
    assert collect_sorted_tuples(result_df, *METRIC_COLUMNS) == expected
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD|Exchange", capsys.readouterr().out)


def test_handles_edge_cases_and_repetitive_text(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "b\r\n"], k=length))
        for length in range(0, 120, 2)
    ]
    boundary_texts = [
        f"{generate_text(1, 15)} {generate_text(2, filler_length)} {generate_text(1, 15)}"
        for filler_length in (69, 70)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                *boundary_texts,
                f"{LONG_TEXT} {LONG_TEXT[:200]}",
            ]
        )
    )
    ids, texts = zip(*rows, *rows[:5])
    scored_df = with_quality(
        with_conflicting_columns(
            documents(spark, texts, ids), "n_words", "score", "kept"
        ),
        NEUTRAL_MODEL,
    )
    expected = sorted(map(measured, ids, texts))
    assert collect_sorted_tuples(scored_df, *METRIC_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_score_is_mean_log_ratio_and_threshold_is_inclusive(spark):
    model = LikelihoodRatio.fit(
        documents(spark, ["a b", None]), documents(spark, ["a b", "a!"]), smoothing=1
    )
    # The target has 3 n-grams: "a", "b" and "a b". The raw corpus has 6: "a" twice and the rest once each.
    ab_score = 2 * math.log((2 / 3) / (1 / 2)) / 3
    punctuation_score = 2 * math.log((1 / 3) / (1 / 2)) / 3
    scored_df = with_quality(
        documents(spark, ["a b", "a!", "a"]),
        model,
        QualityRules(least_words=1, least_score=0),
    )
    expected_scores = [
        pytest.approx(score, abs=1e-5) for score in (ab_score, punctuation_score, 0)
    ]
    assert collect_sorted_tuples(scored_df, "doc_id", "score", "kept") == list(
        zip(range(3), expected_scores, [True, False, True])
    )


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs_df = DOCUMENTS.read(spark, medium_dir)
    labelled_df = docs_df.join(LABELS.read(spark, medium_dir), "doc_id")
    is_train = col("doc_id") % 2 == 0
    model = LikelihoodRatio.fit(
        labelled_df.where(is_train & (col("quality") == 1)), docs_df
    )
    scored_df = with_quality(labelled_df.where(~is_train), model).where(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_sorted_tuples(scored_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert set(LikelihoodRatio.fit(empty_df, documents(spark, ["a"])).log_ratios) == {
        0.0
    }
    assert with_quality(empty_df, NEUTRAL_MODEL).collect() == []


def test_fitting_and_scoring_use_same_ngrams(spark):
    target_df = documents(spark, ["a b,\x0bé", None, ""])
    raw_df = documents(spark, ["w x y z"])
    model = LikelihoodRatio.fit(target_df, raw_df, smoothing=1.0)
    assert (
        sorted(value for value in model.log_ratios if value)
        == [-0.69315] * 7 + [0.69315] * 7
    )
    scores = [
        row.score for row in with_quality(target_df.union(raw_df), model).collect()
    ]
    assert sorted(scores) == pytest.approx([-0.69315, 0, 0, 0.69315])
