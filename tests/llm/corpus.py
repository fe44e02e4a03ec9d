"""Helpers for building small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from gemtally.sources.tables import Table
from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字。かな 🙂\u00a0e\u0301 \u0301x a\x00b\x1cc\u2028d",
    "it's  we'll   '''s 12ab  \n\n  end ",
    "<|endoftext|> ### a|b",
    "x" * 5_000,
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words. Different seeds produce almost no overlap."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


# Exceeds the chunk size that tasks use to process text.
LONG_TEXT = generate_text("long", 200_000)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return make_df(
        spark,
        "doc_id bigint, text string",
        enumerate(texts) if ids is None else zip(ids, texts, strict=True),
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a dummy map column for each of ``names``, plus one whose name needs quoting."""
    return df.withColumns(
        {name: create_map(lit("clash"), lit(1)) for name in (*names, "odd.name")}
    )


def stored(table: Table, data_dir: str) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}
