"""URL allow and block rules, matched by an equi-join on hashed expressions, without Python UDFs.

Each URL is expanded into every combination of host suffix and path prefix that a rule could match. The
first four bytes of each expression's SHA-256 are the join key, the full digest confirms the match, and the
longest matching rule takes precedence. The cost per URL doesn't depend on the number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    explode_outer,
    flatten,
    inline,
    lit,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    when,
)

from gemtally.functions.columns import let, record, with_columns_no_pushdown
from gemtally.llm.urls import ascii_lower, url_host, url_path
from gemtally.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
_PREFIX_HEX_DIGITS = 8


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` rules. Read large rule sets from storage instead."""
    rule_array = array(
        *(
            record(verdict=verdict, host=host, path=path)
            for verdict, host, path in rules
        )
    )
    return spark.range(1).select(
        inline(
            rule_array.cast("array<struct<verdict string, host string, path string>>")
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best-matching ``rule`` (host and path, or null) and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the
    URL's; a null or empty path matches every path. The longest rule takes precedence, and block rules win ties.
    Unmatched URLs get the ``default`` verdict. Rules without a host or a valid verdict are ignored.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. URLs of any length are
    matched in full. Duplicate rows are preserved, other columns are ignored, and either table may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    rules = rules.select(
        "verdict",
        ascii_lower("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    # Only these label counts and path lengths can match a rule. Both sets are bounded by the longest rule's length.
    distinct_sizes = collect_set(size(split("host", r"\."))), collect_set(
        F.length("path")
    )
    label_counts, path_lengths = rules.select(*distinct_sizes).first()

    urls = pages.select(id_column, url_host(url_column), url_path(url_column)).toDF(
        "id", "host", "path"
    )
    urls = urls.groupBy("id", "host", "path").agg(F.count("*").alias("copies"))
    digests = explode_outer(_expression_digests(label_counts, path_lengths))
    expressions = urls.withColumn("digest", digests).withColumn(
        "prefix", _prefix("digest")
    )

    rule = concat("host", "path")
    precedence = record(
        length=F.length(rule),
        blocks=col("verdict") == BLOCK,
        rule=rule,
        verdict=col("verdict"),
    )
    hashed = with_columns_no_pushdown(
        rules, rule_digest=_digest(col("host"), col("path"))
    )
    hashed = hashed.select(
        _prefix("rule_digest").alias("prefix"),
        "rule_digest",
        precedence.alias("precedence"),
    )

    best_match = F.max(when(col("digest") == col("rule_digest"), col("precedence")))
    classified = (
        lookup_join(expressions, hashed.distinct(), ["prefix"])
        .groupBy(*urls.columns)
        .agg(best_match.alias("winner"))
    )
    return classified.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("id").alias(id_column),
        "host",
        "path",
        col("winner.rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Hash every combination of the row's host suffixes and path prefixes of the given sizes."""

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return let(
            max_size,
            lambda limit: F.filter(
                lit(sorted(sizes)).cast("array<int>"), lambda n: n <= limit
            ),
        )

    counts = filter_sizes(label_counts, size(split("host", r"\.")))
    hosts = transform(
        counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    paths = transform(
        filter_sizes(path_lengths, F.length("path")),
        lambda length: substring("path", 1, length),
    )
    return flatten(
        transform(
            hosts, lambda host: transform(paths, lambda path: _digest(host, path))
        )
    )


def _digest(host: Column, path: Column) -> Column:
    # '#' is a safe delimiter because it can't appear in a URL's host or path.
    return sha2(concat(host, lit("#"), path), 256)


def _prefix(digest_column: str) -> Column:
    return conv(substring(digest_column, 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")
