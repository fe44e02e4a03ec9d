"""Prepare training tokens from raw documents: filter by quality and toxicity, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from gemtally.llm.bpe import BytePairCodec
from gemtally.llm.decontamination import with_benchmark_matches
from gemtally.llm.frames import apply_text_filter, with_struct_fields
from gemtally.llm.near_duplicates import drop_near_duplicates
from gemtally.llm.quality import with_quality
from gemtally.llm.queries import BYTE_RANKS, fit_quality, fit_toxicity
from gemtally.llm.tables import BENCHMARK, DOCUMENTS, tokenizer_file
from gemtally.llm.tasks import clean_text
from gemtally.llm.token_ids import token_count
from gemtally.llm.toxicity import with_toxicity
from gemtally.session import build_session
from gemtally.storage import Workspace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or dissimilar to those labelled high quality."""
    quality_model = fit_quality(docs, data_dir)
    return apply_text_filter(
        docs, lambda texts: with_quality(texts, quality_model).filter("kept")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a tagger fitted on the ``labels`` table. Empty texts are kept."""
    toxicity_model = fit_toxicity(spark, data_dir)
    return apply_text_filter(
        docs,
        lambda texts: with_toxicity(texts, toxicity_model).filter(
            col("predicted") == 0
        ),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping each cluster's lowest ID."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Empty texts are kept."""
    benchmark_df = BENCHMARK.read(spark, data_dir)
    return apply_text_filter(
        docs,
        lambda texts: with_benchmark_matches(texts, benchmark_df).filter(
            size("matches") == 0
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document into packed ``ids`` and flag whether it round-trips. Null texts yield no tokens."""
    codec = BytePairCodec(spark, tokenizer_file(BYTE_RANKS))
    encoded_df = with_struct_fields(
        docs.select("doc_id", "text"), codec.encoded_and_decoded("text")
    )
    round_trips = col("decoded") == clean_text("text").cast("binary")
    return encoded_df.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        "ids",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark, "corpus") as workspace:
        docs = workspace.store(
            filter_stages[0](spark, DOCUMENTS.read(spark, data_dir), data_dir)
        )
        for stage in filter_stages[1:]:
            docs = workspace.replace(docs, stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir), "corpus")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
