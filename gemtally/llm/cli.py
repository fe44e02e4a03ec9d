"""The command line of the corpus operators: ``python -m gemtally.llm COMMAND SOURCE OUTPUT``.

``SOURCE`` is a folder of corpus tables, or an archive for ``fetch``. ``OUTPUT`` must not exist yet.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit, octet_length

from gemtally.llm import queries
from gemtally.llm.capture_index import whole_domain
from gemtally.llm.decontamination import Containment, contaminated_pairs
from gemtally.llm.near_duplicates import Similarity, drop_near_duplicates
from gemtally.llm.sharding import assign_shards, write_shards
from gemtally.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from gemtally.llm.token_ids import tokenized
from gemtally.llm.token_records import write_token_records
from gemtally.llm.url_filter import ALLOW, BLOCK, classify_urls
from gemtally.llm.warc import find_captures, read_captures, write_archive
from gemtally.session import build_session
from gemtally.storage import SharedPath

SCANS = {
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "licences": queries.licence_scan,
}


def scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each document's quality verdict, toxicity or licence."""
    SCANS[args.subject](spark, args.source).write.parquet(args.output)


def deduplicate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one document of each group of near copies."""
    similarity = Similarity(shingle_words=args.shingle_words)
    drop_near_duplicates(DOCUMENTS.read(spark, args.source), similarity).write.parquet(
        args.output
    )


def leaks(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the benchmark items that each document contains."""
    docs, items = (table.read(spark, args.source) for table in (DOCUMENTS, BENCHMARK))
    contaminated_pairs(docs, items, Containment(percent=args.percent)).write.parquet(
        args.output
    )


def urls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Judge each page's URL by a list of allow and block rules."""
    rules = spark.read.csv(args.rules, header=True)
    classify_urls(PAGES.read(spark, args.source), rules, args.default).write.parquet(
        args.output
    )


def shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents as shards of near-equal text bytes that keep like documents together."""
    docs = DOCUMENTS.read(spark, args.source)
    assigned = assign_shards(
        docs.withColumn("size", octet_length("text")), args.by, args.target_bytes
    )
    write_shards(docs, assigned, args.output)


def tokenize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the documents' token ids as checksummed records with an offset index."""
    ids = tokenized("text", args.tokenizer, args.end_id)
    write_token_records(
        DOCUMENTS.read(spark, args.source), ids, SharedPath(spark, args.output)
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the pages as WARC files with a capture index."""
    write_archive(PAGES.read(spark, args.source), SharedPath(spark, args.output))


def fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the pages of some domains out of an archive."""
    folder = SharedPath(spark, args.source)
    hosts = spark.range(1).select(explode(lit(args.domains)).alias("host"))
    read_captures(
        folder, find_captures(folder, hosts, whole_domain("host"))
    ).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gemtally.llm", description="Prepare text corpora for model training."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def command(action: Callable) -> Callable:
        options = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        options.add_argument("source", help="the folder to read")
        options.add_argument("output", help="a new folder for the result")
        return options.add_argument

    option = command(scan)
    option("--for", dest="subject", choices=SCANS, required=True)
    option = command(deduplicate)
    option("--shingle-words", type=int, default=Similarity.shingle_words)
    option = command(leaks)
    option(
        "--percent",
        type=int,
        default=Containment.percent,
        help="how much of an item a document must have",
    )
    option = command(urls)
    option("--rules", required=True, help="CSV files with the header verdict,host,path")
    option(
        "--default",
        choices=(ALLOW, BLOCK),
        default=ALLOW,
        help="the verdict where no rule fits",
    )
    option = command(shard)
    option(
        "--by",
        nargs="+",
        default=["lang", "source", "size"],
        help="the columns to cut along",
    )
    option("--target-bytes", type=int, default=1 << 30)
    option = command(tokenize)
    option("--tokenizer", required=True, help="a file of the tokenizers library")
    option("--end-id", type=int, help="an id to append to each document")
    command(archive)
    option = command(fetch)
    option(
        "--domains",
        nargs="+",
        required=True,
        help="hosts, each with all its subdomains",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    spark = build_session(f"gemtally.llm {args.command}")
    if SharedPath(spark, args.output).exists():
        raise SystemExit(f"{args.output} exists already; name a new folder")
    args.action(spark, args)
