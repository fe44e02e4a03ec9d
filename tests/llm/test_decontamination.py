"""Tests for the containment search against a brute-force comparison of all benchmark items and documents."""

import re

from gemtally.llm import queries
from gemtally.llm.decontamination import contaminated_pairs, with_benchmark_matches
from gemtally.llm.tables import BENCHMARK, DOCUMENTS
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    stored,
    generate_text,
    with_conflicting_columns,
)


def brute_force_overlaps(docs, items):
    def extract_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(5))))

    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in items]
    overlaps = (
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
    )
    return sorted(
        (*row, row[3] / row[2])
        for row in overlaps
        if row[2] and 100 * row[3] >= 80 * row[2]
    )


def benchmark(spark, items):
    return make_df(spark, BENCHMARK.schema, items)


def test_query_matches_brute_force(spark, medium_dir):
    docs = [(row["doc_id"], row["text"]) for row in stored(DOCUMENTS, medium_dir)]
    expected = brute_force_overlaps(
        docs, [(row["item_id"], row["text"]) for row in stored(BENCHMARK, medium_dir)]
    )
    assert len(expected) > 10
    assert (
        collect_sorted_tuples(queries.benchmark_contamination(spark, medium_dir))
        == expected
    )


def test_detects_full_truncated_split_and_reformatted_items_across_index_blocks(spark):
    items = [
        (size, generate_text(size, size)) for size in (5, 6, 9, 14, 24, 54, 104, 504)
    ]
    texts = []
    for size, item in items:
        words, filler = item.split(), generate_text("filler", 300)
        threshold_length = 4 + (size - 4) * 4 // 5
        texts += [
            f"{filler} {' '.join(words[:length])} {filler}"
            for length in (threshold_length - 1, threshold_length, size)
        ]
        texts.append(
            " ".join([*words[: size // 2 + 2], filler, *words[size // 2 - 2 :]])
        )
        texts.append("“" + ",\n".join(words).upper() + "”")
    texts.append(f"{LONG_TEXT} {items[3][1]}")
    input_dfs = (documents(spark, texts), benchmark(spark, items))
    expected = brute_force_overlaps(enumerate(texts), items)
    matched_df = with_benchmark_matches(*input_dfs, index_bytes=10_000)
    assert (
        collect_sorted_tuples(matched_df.selectExpr("doc_id", "inline(matches)"))
        == expected
    )
    assert (
        collect_sorted_tuples(contaminated_pairs(*input_dfs, index_bytes=10_000))
        == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    short_text = " ".join(generate_words("short", 3))
    long_text = generate_text("item", 20)
    items_df = benchmark(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, short_text),
            (5, long_text),
            (5, long_text),
            (None, long_text),
        ],
    )
    texts = [
        f"a {short_text} b",
        " ".join(short_text.split()[:2]),
        long_text,
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 2, *[None] * len(EDGE_CASE_TEXTS)]),
        "matches",
        "item_id",
    )
    actual = collect_sorted_tuples(
        contaminated_pairs(docs_df, with_conflicting_columns(items_df, "doc_id")),
        "doc_id",
        "item_id",
    )
    assert actual == [(0, 4), (2, None), (2, None), (2, 5), (2, 5)]
    assert sorted(with_benchmark_matches(docs_df, items_df).columns) == sorted(
        docs_df.columns
    )


def test_empty_tables(spark):
    assert (
        contaminated_pairs(
            documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        contaminated_pairs(
            documents(spark, []), benchmark(spark, [(1, generate_text(1, 9))])
        ).collect()
        == []
    )
