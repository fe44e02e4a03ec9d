"""Tests for the corpus pipeline, using injected documents that target each stage."""

import pytest

import corpus_pipeline
from gemtally.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.building import write_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, stored, with_conflicting_columns

CLEAN, JUNK, TOXIC, COPY, NEAR_COPY, LEAK = range(10_000, 10_006)


@pytest.fixture(scope="module")
def planted_dir(small_dir, tmp_path_factory):
    docs, labels, items = (
        stored(table, small_dir) for table in (DOCUMENTS, LABELS, BENCHMARK)
    )
    clean_ids = {row["doc_id"] for row in labels if row["quality"] and not row["toxic"]}
    source_texts = sorted(
        {
            row["text"]
            for row in docs
            if row["doc_id"] in clean_ids and row["n_chars"] > 1_500
        }
    )
    # Synthetic data: reverse the word order of clean texts to get new documents, then inject one defect per case.
    clean, low_quality, toxic, contaminated = (
        " ".join(text.split()[::-1]) for text in source_texts[:4]
    )
    insults = " ".join(
        f"{word} idiot moron loser stupid trash scum" for word in toxic.split()[:2]
    )
    item_text = items[0]["text"]
    injected_texts = [
        clean,
        low_quality.replace(" ", "### "),
        f"{toxic} {insults}",
        clean,
        f"{clean} end",
        f"{contaminated} {item_text}",
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*injected_texts, *EDGE_CASE_TEXTS], CLEAN)
    ]

    folder = tmp_path_factory.mktemp("planted")
    write_table(
        folder, DOCUMENTS, [tuple(row.values()) for row in docs] + rows + rows[:1]
    )
    write_table(folder, LABELS, [tuple(row.values()) for row in labels])
    write_table(folder, BENCHMARK, [tuple(row.values()) for row in items])
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, planted_dir, tmp_path
):
    docs_df = with_conflicting_columns(
        DOCUMENTS.read(spark, planted_dir),
        "kept",
        "score",
        "predicted",
        "matches",
        "ids",
        "_row",
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [CLEAN, CLEAN, TOXIC, COPY, NEAR_COPY, LEAK],
        [CLEAN, CLEAN, COPY, NEAR_COPY, LEAK],
        [CLEAN, LEAK],
        [CLEAN],
    ]
    for (name, stage), expected in zip(filters, expected_ids_by_stage, strict=True):
        stage(spark, docs_df, planted_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        assert [
            doc_id
            for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
            if doc_id >= CLEAN
        ] == expected
    assert docs_df.count() > 120
    encoded_df = encode(spark, docs_df, planted_dir).filter(
        "round_trips AND n_tokens > 0"
    )
    assert collect_sorted_tuples(encoded_df, "doc_id") == collect_sorted_tuples(
        docs_df, "doc_id"
    )


def test_downstream_stages_handle_edge_cases(spark, planted_dir):
    edge_case_df = DOCUMENTS.read(spark, planted_dir).filter(f"doc_id > {LEAK}")
    # Two of these texts differ only in case, so they count as duplicates.
    counts = [
        stage(spark, edge_case_df, planted_dir).toArrow().num_rows
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert counts == [
        len(EDGE_CASE_TEXTS),
        len(EDGE_CASE_TEXTS) - 1,
        len(EDGE_CASE_TEXTS),
        len(EDGE_CASE_TEXTS),
    ]


def test_empty_tables(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_table(tmp_path, table, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
