"""End-to-end tests for the corpus CLI commands and their output files."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from gemtally.llm import queries
from gemtally.llm.cli import main
from gemtally.llm.tables import DOCUMENTS, PAGES, tokenizer_file
from gemtally.llm.token_records import scan_records
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import stored


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("gemtally.llm.cli.build_session", lambda name: spark)

    def run_command(command, *options, source=small_dir):
        main([command, str(source), str(tmp_path / command), *map(str, options)])
        return tmp_path / command

    return run_command


def column(path, name):
    return pq.read_table(path)[name].to_pylist()


def read_doc_ids(data_dir):
    return sorted(row["doc_id"] for row in stored(DOCUMENTS, data_dir))


def read_org_pages(data_dir):
    pages = (
        row
        for row in stored(PAGES, data_dir)
        if urlsplit(row["url"]).hostname.endswith(".org")
    )
    return sorted((row["page_id"], row["html"].encode()) for row in pages)


def test_scan_covers_all_documents_and_rejects_existing_output(run, small_dir):
    assert sorted(column(run("scan", "--for", "quality"), "doc_id")) == read_doc_ids(
        small_dir
    )
    with pytest.raises(SystemExit, match="exists already"):
        run("scan", "--for", "toxicity")


def test_deduplicate_removes_duplicate_texts(run, small_dir):
    texts = column(run("deduplicate"), "text")
    assert 0 < len(texts) == len(set(texts)) < len(read_doc_ids(small_dir))


def test_leaks_output_matches_contamination_query(run, spark, small_dir):
    assert collect_sorted_tuples(
        spark.read.parquet(str(run("leaks")))
    ) == collect_sorted_tuples(queries.benchmark_contamination(spark, small_dir))


def test_urls_loads_rules_from_file(run, small_dir, tmp_path):
    (tmp_path / "rules.csv").write_text("verdict,host,path\nallow,org,\n")
    rows = pq.read_table(
        run("urls", "--rules", tmp_path / "rules.csv", "--default", "block")
    ).to_pylist()
    assert {row["page_id"] for row in rows if row["verdict"] == "allow"} == set(
        dict(read_org_pages(small_dir))
    )


def test_shard_writes_all_documents(run, small_dir):
    shards_dir = run("shard", "--target-bytes", 200_000)
    assert sorted(column(shards_dir, "doc_id")) == read_doc_ids(small_dir)
    assert len(set(column(shards_dir, "shard"))) > 1


def test_token_files_can_be_read_without_spark(run, small_dir):
    output_dir = run(
        "tokenize", "--tokenizer", tokenizer_file(queries.WORD_TOKENIZER), "--end-id", 7
    )
    records = []
    for file in sorted(output_dir.glob("records/*.rec")):
        with file.open("rb") as stream:
            records += [(doc_id, ids[-1]) for doc_id, ids in scan_records(stream)]
    assert records == [(doc_id, 7) for doc_id in read_doc_ids(small_dir)]


def test_fetch_filters_archive_by_domain(run, small_dir):
    output_dir = run("fetch", "--domains", "org", source=run("archive"))
    assert (
        sorted(zip(column(output_dir, "page_id"), column(output_dir, "payload")))
        == read_org_pages(small_dir)
        != []
    )
