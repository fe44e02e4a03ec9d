"""Tests for token record files: round trips, on-disk format and shuffled reads."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gemtally.llm import queries
from gemtally.llm.files import CorruptRecord
from gemtally.llm.tables import DOCUMENTS, tokenizer_file
from gemtally.llm.token_ids import tokenized, unpack_ids
from gemtally.llm.token_records import (
    decode_record,
    read_index,
    read_token_records,
    scan_records,
    encode_record,
    write_token_records,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    stored,
    with_conflicting_columns,
)


def get_reference_token_ids(texts, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_token_docs(spark, num_docs):
    """Create tokenized documents where document ``n`` contains token ID 7 repeated ``n`` times."""
    return spark.range(num_docs).selectExpr(
        "id AS doc_id", "unhex(repeat('07000000', id)) AS packed"
    )


def test_query_matches_reference_tokenizer(spark, small_dir):
    docs = sorted((row["doc_id"], row["text"]) for row in stored(DOCUMENTS, small_dir))
    sequences = [[*ids, 2] for ids in get_reference_token_ids(text for _, text in docs)]
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), start, ids in zip(
            docs, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
    assert collect_sorted_tuples(queries.token_records(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip(spark, folder, name, by_word):
    texts = [
        "no id",
        "twice",
        "twice",
        "İ. a.\u0338 it.'s x,,. 1.5 `a` ` <|ENDOFTEXT|>.",
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
    ]
    doc_ids = [None, -1, -1, *range(len(texts) - 3)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_ids), "ids", "start", "file"
    )
    write_token_records(
        docs_df, tokenized("text", tokenizer_file(name), by_word=by_word), folder
    )
    sequences = get_reference_token_ids(texts, name)
    records_df = read_token_records(folder).withColumn("ids", unpack_ids("ids"))
    assert collect_sorted_tuples(records_df) == list(
        zip(doc_ids, accumulate(map(len, sequences), initial=0), sequences)
    )


def test_records_are_sorted_by_doc_id_across_files(spark, folder):
    write_token_records(
        make_token_docs(spark, 60).orderBy(F.hash("doc_id")),
        col("packed"),
        folder,
        file_bytes=300,
    )
    files = sorted(Path(folder.uri, "records").iterdir())
    records = []
    for file in files:
        with file.open("rb") as stream:
            records += [(doc_id, ids.tolist()) for doc_id, ids in scan_records(stream)]
    assert len(files) > 8
    assert records == [(i, [7] * i) for i in range(60)]
    with pytest.raises(FileExistsError):
        write_token_records(make_token_docs(spark, 1), col("packed"), folder)


def test_indexed_reads_support_shuffling_and_detect_truncation(spark, folder):
    write_token_records(make_token_docs(spark, 60), col("packed"), folder)
    first_file = min(Path(folder.uri, "records").iterdir())
    # Simulate a partial file left by a task whose executor was lost.
    first_file.with_name("part-000000-0000-lost.rec").write_bytes(
        first_file.read_bytes()[:50]
    )

    order, same_seed_order, other_seed_order = (
        [row.doc_id for row in read_token_records(folder, seed=seed).collect()]
        for seed in (1, 1, 2)
    )
    assert order == same_seed_order != other_seed_order
    assert sorted(order) == list(range(60)) != order
    assert collect_sorted_tuples(
        read_token_records(folder, read_index(folder).filter("doc_id = 4")),
        "doc_id",
        "start",
    ) == [(4, 6)]

    first_file.write_bytes(first_file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="ends inside"):
        read_token_records(folder).collect()


def test_masked_checksums_cover_every_record_byte():
    def compute_masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)

    payload = struct.pack("<B?q2I", 4, True, 9, 1, 70_000)
    length = struct.pack("<Q", len(payload))
    record = encode_record(9, np.array([1, 70_000]))
    assert record == length + compute_masked_crc(length) + payload + compute_masked_crc(
        payload
    )
    for offset in range(len(record)):
        with pytest.raises(CorruptRecord):
            decode_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )


def test_empty_input(spark, folder):
    write_token_records(make_token_docs(spark, 0), col("packed"), folder)
    assert read_token_records(folder).collect() == []
