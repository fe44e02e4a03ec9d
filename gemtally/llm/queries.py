"""Predefined queries that run the corpus operators on the full tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from gemtally.llm.bpe import BytePairCodec
from gemtally.llm.capture_index import exact_url
from gemtally.llm.crf import Crf
from gemtally.llm.decontamination import contaminated_pairs
from gemtally.llm.frames import with_struct_fields
from gemtally.llm.licences import LicenceClassifier, with_licences
from gemtally.llm.near_duplicates import Similarity, near_duplicate_groups
from gemtally.llm.quality import LikelihoodRatio, with_quality
from gemtally.llm.sharding import assign_shards
from gemtally.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, tokenizer_file
from gemtally.llm.token_ids import token_count, tokenized
from gemtally.llm.token_records import read_token_records, write_token_records
from gemtally.llm.toxicity import fit_on_documents, with_toxicity
from gemtally.llm.url_filter import ALLOW, BLOCK, classify_urls, rule_table
from gemtally.llm.warc import find_captures, read_captures, write_archive
from gemtally.operators.joins import lookup_join
from gemtally.storage import create_scratch_folder

SHARDS = 24
# Per-document storage overhead in a shard, in addition to the text.
RECORD_OVERHEAD_BYTES = 8
BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return contaminated_pairs(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% Jaccard similarity threshold on two-word shingles."""
    return near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), Similarity(shingle_words=2)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 byte-balanced shards, range-partitioned by language, size and checksum.

    Exact duplicates match on all three keys, so they share a shard unless a shard boundary falls between them.
    """
    content = coalesce("text", lit("")).cast("binary")
    size = octet_length(content).cast("long") + RECORD_OVERHEAD_BYTES
    docs = DOCUMENTS.read(spark, data_dir).withColumns(
        {"size": size, "text_crc32": crc32(content)}
    )
    return assign_shards(docs, ["lang", "size", "text_crc32"], shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into record files, then read back each document's offset, token count and checksum."""
    folder = create_scratch_folder(spark, "token-records")
    token_ids = tokenized(
        "text", tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT_ID, by_word=True
    )
    write_token_records(DOCUMENTS.read(spark, data_dir), token_ids, folder)
    summary_columns = token_count("ids").alias("n_tokens"), crc32("ids").alias(
        "ids_crc32"
    )
    return read_token_records(folder).select("doc_id", "start", *summary_columns)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, or ``unknown``, and the matching paragraphs."""
    docs = DOCUMENTS.read(spark, data_dir)
    scanned = with_licences(docs, LicenceClassifier.fit(docs))
    return scanned.select("doc_id", "licence", "probability", "families", "findings")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up every URL in the capture index and read its records back."""
    pages = PAGES.read(spark, data_dir)
    folder = create_scratch_folder(spark, "web-archive")
    write_archive(pages, folder)
    records = read_captures(folder, find_captures(folder, pages, exact_url("url")))
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out from training."""
    scored = with_toxicity(
        DOCUMENTS.read(spark, data_dir), fit_toxicity(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    return classify_urls(PAGES.read(spark, data_dir), rule_table(spark, URL_RULES))


URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's heuristic metrics, its likelihood-ratio score and whether it passes the quality filter."""
    docs = DOCUMENTS.read(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality(docs, fit_quality(docs, data_dir)).select(
        "doc_id", *metrics, "base_failed", "kept", "score"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and digests of the ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_RANKS))
    return with_struct_fields(
        DOCUMENTS.read(spark, data_dir), codec.encoded_and_decoded("text")
    ).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_quality(raw: DataFrame, data_dir: str) -> LikelihoodRatio:
    """Fit the likelihood ratio of the documents labelled high quality in ``data_dir`` against all of ``raw``."""
    spark = raw.sparkSession
    target_ids = (
        LABELS.read(spark, data_dir)
        .filter(col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    return LikelihoodRatio.fit(
        lookup_join(DOCUMENTS.read(spark, data_dir), target_ids, ["doc_id"], "inner"),
        raw,
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> Crf:
    """Train the toxicity tagger on the labels in ``data_dir``, holding out a quarter for evaluation."""
    return fit_on_documents(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~_is_held_out()),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
