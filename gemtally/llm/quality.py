"""Document quality filtering using heuristics and a hashed n-gram likelihood ratio, without Python UDFs.

Unigrams and bigrams are hashed into a fixed number of buckets and counted over the full trusted target corpus
and the full raw corpus. A document's score is the mean, over its n-grams, of the log ratio of the two
multinomials (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023). It is
about 0 or higher for text that resembles the target, and decreases with n-grams found only in the
raw corpus. Counting shuffles one row per bucket and task; scoring requires no shuffle.
"""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gemtally.functions.columns import let, record
from gemtally.llm.frames import with_struct_fields

# In Java regexes, whitespace is ASCII only: U+0009 to U+000D and the space character.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
# Java matches explicitly listed characters with a lookup table, which is faster than a union of named classes.
_PUNCTUATION = "".join(f"\\{char}" for char in string.punctuation)
# Tokens are runs of ASCII punctuation or of other non-whitespace, so the model sees punctuation attached to words.
_TOKEN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: a document needs at least ``least_words`` words and a score of at least ``least_score``.

    At most ``repeat_percent`` of its words may be covered by repeated windows of ``repeat_window`` words.
    """

    least_words: int = 20
    repeat_window: int = 8
    repeat_percent: int = 30
    least_score: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatio:
    """Log ratio of the target corpus probability to the raw corpus probability for each n-gram bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        text_column: str = "text",
        num_buckets: int = 16_384,
        smoothing: float = 4.0,
    ) -> "LikelihoodRatio":
        """Fit the ratios from all n-grams in both tables. If either table has no n-grams, every ratio is 1.

        Additive smoothing, equal to ``smoothing`` n-grams in the smaller table, limits the effect of sparse buckets.
        """
        counts = [_bucket_counts(df, text_column, num_buckets) for df in (target, raw)]
        target_total, raw_total = map(sum, counts)
        if not target_total or not raw_total:
            return cls((0.0,) * num_buckets)
        epsilon = smoothing / min(target_total, raw_total)
        ratios = (
            (target_count / target_total + epsilon) / (raw_count / raw_total + epsilon)
            for target_count, raw_count in zip(*counts)
        )
        return cls(tuple(round(math.log(ratio), 5) for ratio in ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
        # Catalyst constant-folds this into one array, which is far cheaper to build than a literal per bucket.
        lookup = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        num_buckets = len(self.log_ratios)

        def mean_log_ratio(ngrams: Column) -> Column:
            total = aggregate(
                ngrams,
                lit(0.0),
                lambda acc, ngram: acc + lookup[_bucket(ngram, num_buckets)],
            )
            return total / greatest(size(ngrams), lit(1))

        return let(_ngram_hashes(text), mean_log_ratio)


def with_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the quality metric, ``score`` and filter flag columns, computed over each full text.

    Texts are split on ASCII whitespace. ``n_words``, ``word_chars`` and ``n_symbols`` count the words, their code
    points and the symbols ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words in windows that occur more than once. ``base_failed`` flags texts that
    are too short or too repetitive; ``kept`` requires passing these checks and a score at or above the threshold.

    A null or empty text gets zero for every metric and is not kept. Results depend only on a row's text,
    so ties and duplicate rows are treated identically. Empty input returns an empty result.
    """
    text = coalesce(col(text_column), lit(""))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        return record(
            **{name: count.cast("long") for name, count in counts.items()},
            score=model.score(text),
        )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.least_words) | (
        100 * n_repeat_words > rules.repeat_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("score") >= rules.least_score),
    }
    return with_struct_fields(
        docs, let(regexp_extract_all(text, lit(_WORD), 0), compute_metrics)
    ).withColumns(flags)


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _ngram_hashes(text: Column) -> Column:
    return let(
        _window_hashes(_tokens(text), 1),
        lambda unigrams: concat(unigrams, _hash_pairs(unigrams, 1)),
    )


def _bucket(ngram: Column, num_buckets: int) -> Column:
    return pmod(ngram, lit(num_buckets))


def _bucket_counts(docs: DataFrame, text_column: str, num_buckets: int) -> list[int]:
    """Count the ``_ngram_hashes`` per bucket, hashing exploded rows because Spark has no codegen for lambdas."""
    tokenized = docs.select(explode(array(_tokens(col(text_column)))).alias("token"))
    token_pairs = tokenized.select(
        inline(
            arrays_zip("token", F.slice("token", 2, array_size("token")).alias("next"))
        )
    )
    hashed = token_pairs.withColumn("unigram", xxhash64("token"))
    bigram = when(col("next").isNotNull(), xxhash64("unigram", xxhash64("next")))
    ngrams = hashed.select(explode(array("unigram", bigram)).alias("ngram")).dropna()
    counts = dict(ngrams.groupBy(_bucket(col("ngram"), num_buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _count_duplicates(values: Column) -> Column:
    """Count the elements of ``values`` that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a window of ``width`` words that occurs more than once in the text."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(lit(width), start - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_windows(windows: Column) -> Column:
        sorted_windows = sort_array(
            transform(windows, lambda window, start: record(window=window, start=start))
        )
        return when(_count_duplicates(windows) == 0, 0).otherwise(
            let(let(sorted_windows, find_repeated_starts), count_covered_words)
        )

    return let(_window_hashes(words, width), count_from_windows)


def _window_hashes(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` words by combining the hashes of its two halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    return let(
        _window_hashes(words, width - width // 2),
        lambda half_hashes: _hash_pairs(half_hashes, width // 2),
    )


def _hash_pairs(hashes: Column, offset: int) -> Column:
    """Hash each element of ``hashes`` together with the element ``offset`` positions after it."""
    shifted = F.slice(hashes, offset + 1, size(hashes))
    return zip_with(
        F.slice(hashes, 1, size(shifted)),
        shifted,
        lambda left, right: xxhash64(left, right),
    )
