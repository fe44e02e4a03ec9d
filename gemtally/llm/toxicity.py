"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels, taken from annotated spans where available. With only document-level
labels, word labels are derived by weak supervision: the words or prefixes that best distinguish each toxic
document from clean ones are tagged as toxic. Training uses a bounded sample of labelled documents;
inference processes every text in full and needs no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    flatten,
    octet_length,
    size,
)

from gemtally.llm.crf import MARKED, PLAIN, UNKNOWN, Chain, Crf, extract_word_features
from gemtally.llm.frames import bounded_sample, with_struct_fields, with_prefix_sum
from gemtally.llm.tasks import iter_chunks, clean_text, map_chunks
from gemtally.llm.words import Words, to_list_array, to_struct_array
from gemtally.storage import Workspace

TOXICITY_THRESHOLD = 0.3

_RESULT_SCHEMA = "score double, expected_words double, spans array<struct<start bigint, end bigint, probability double>>"
# Weights of a document's second-highest and highest marginals in its score.
_SCORE_WEIGHTS = np.array([0.75, 0.25])
# Number of words per toxic document that are assumed to explain its label.
_INDICATOR_WORDS = 2
# Assumed frequency ratio of a toxic feature in toxic versus clean documents.
_TOXIC_LIFT = 30
# Log-likelihood ratio thresholds: the minimum for an indicator, and the level below which a feature is benign.
_LEAST_EVIDENCE, _HARMLESS_EVIDENCE = 6.0, -2.0
_HASH_BUCKETS = 1 << 23
_BATCH_BYTES = 64 << 10


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and text bytes per class (toxic and clean) in the training sample.

    Documents are sampled by a hash of their id; if they exceed the byte limit, the longest are dropped.
    """

    documents: int = 5_000
    text_bytes: int = 8 << 20


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> Crf:
    """Fit a CRF on the ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels are ignored, and a document with conflicting labels counts as toxic. Without both
    toxic and clean examples, the model flags nothing as toxic.
    """
    valid_labels = labels.filter(col("toxic").isNotNull())
    sample = _collect_training_sample(
        docs,
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        ),
        limits,
    )

    def iter_labelled() -> Iterator[tuple[Words, np.ndarray]]:
        return (
            (words, rows["toxic"].to_numpy()) for words, rows in _iter_batches(sample)
        )

    labeller = WeakLabeller(iter_labelled)
    return Crf.fit(
        [
            (Chain.of(words), labeller.tags(words, is_toxic))
            for words, is_toxic in iter_labelled()
        ]
    )


def fit_on_spans(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> Crf:
    """Fit a CRF on the ``docs`` that have ``labels`` (``doc_id``, ``spans``); words outside the spans are non-toxic.

    ``spans`` lists ``start`` and ``end`` code point offsets, and is empty for a clean document. Nulls are ignored.
    """
    grouped = labels.filter(col("spans").isNotNull()).groupBy("doc_id")
    spans = grouped.agg(flatten(collect_set("spans")).alias("spans")).withColumn(
        "toxic", size("spans") > 0
    )
    batches = _iter_batches(_collect_training_sample(docs, spans, limits))
    return Crf.fit(
        [
            (Chain.of(words), _span_tags(words, rows["spans"].to_pylist()))
            for words, rows in batches
        ]
    )


def with_toxicity(
    docs: DataFrame,
    model: Crf,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``score``, ``predicted``, ``expected_words`` and ``spans`` columns.

    ``score`` is a weighted mean of the text's two highest marginals: one word with probability 1 gives 0.25, two
    give 1, and length alone has no effect. ``predicted`` is 1 if the score is at least ``threshold``; lower it to
    flag texts with a single toxic word. ``expected_words`` is the sum of all marginals. ``spans`` are the runs
    of words with a marginal of at least 0.5, as half-open code point offsets.

    Null texts and texts without words score 0. Results depend only on the text, so duplicate rows score the
    same. Empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result = map_chunks(
        clean_text(text_column),
        lambda texts: score_texts(texts, broadcast_model.value),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, result).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def score_texts(texts: pa.Array, model: Crf) -> pa.Array:
    """Return the score, expected toxic word count and toxic spans of each text in a chunk."""
    words = Words.without_punctuation(texts)
    marginals = model.marginals(Chain.of(words))
    text_indices = words.owners
    is_text_start = words.opens_text
    top_two = [
        np.sort(np.append(probs, [0, 0]))[-2:]
        for probs in np.split(marginals, words.bounds[1:-1])
    ]

    is_toxic = marginals >= 0.5
    extends_span = is_toxic & np.roll(is_toxic, 1) & ~is_text_start
    first_idx = np.flatnonzero(is_toxic & ~extends_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(extends_span, -1))
    starts, ends = words.character_offsets(
        np.stack([words.starts[first_idx], words.ends[last_idx]])
    )
    # Round off floating-point noise, which depends on the other texts in the chunk.
    span_probs = np.maximum.reduceat(marginals, first_idx).round(9)
    return to_struct_array(
        score=(np.array(top_two) @ _SCORE_WEIGHTS).round(9),
        expected_words=np.bincount(text_indices, marginals, len(texts))
        .astype(float)
        .round(6),
        spans=to_list_array(
            text_indices[first_idx],
            len(texts),
            start=starts,
            end=ends,
            probability=span_probs,
        ),
    )


class WeakLabeller:
    """Derives word labels from document labels, using each spelling feature's frequency in clean and toxic documents.

    Duplicates of a toxic document make all its rare words look toxic, so a feature becomes an indicator only
    if it is among the top-scoring features of at least one toxic document.
    """

    def __init__(
        self, iter_labelled: Callable[[], Iterable[tuple[Words, np.ndarray]]]
    ) -> None:
        """``iter_labelled`` must return a fresh iterable of ``(words, is_toxic)`` batches on each call."""
        self._uses = np.zeros((2, _HASH_BUCKETS), np.int32)
        self._totals = np.ones(2)
        for words, is_toxic in iter_labelled():
            text_indices, codes = np.divmod(
                np.unique(words.owners * len(words.codes) + words.codes),
                len(words.codes),
            )
            classes = is_toxic[text_indices].astype(int)
            np.add.at(
                self._uses.ravel(),
                (classes * _HASH_BUCKETS + _feature_buckets(words)[:, codes]).ravel(),
                np.int32(1),
            )
            self._totals += np.bincount(classes, minlength=2)

        self._is_cue = np.zeros(_HASH_BUCKETS, bool)
        for words, is_toxic in iter_labelled():
            buckets = _feature_buckets(words)
            # Penalize shorter prefixes, because they match more benign words.
            scores = (
                self._unopposed(self._evidence(buckets))
                - np.arange(len(buckets))[:, None]
            )
            best_features = scores.argmax(0)
            best_scores = scores.max(0)
            for text_idx in np.flatnonzero(is_toxic):
                codes = words.codes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
                top_codes = codes[
                    np.argsort(best_scores[codes], kind="stable")[-_INDICATOR_WORDS:]
                ]
                top_codes = top_codes[best_scores[top_codes] >= _LEAST_EVIDENCE]
                self._is_cue[buckets[best_features[top_codes], top_codes]] = True

    def tags(self, words: Words, is_toxic: np.ndarray) -> np.ndarray:
        """Return a weak label for each word.

        In toxic documents, words with an indicator are ``MARKED`` and other words with a positive
        log-likelihood ratio are ``UNKNOWN``. All remaining words are ``PLAIN``.
        """
        buckets = _feature_buckets(words)
        log_ratios = self._evidence(buckets)
        has_indicator = (self._is_cue[buckets] & (self._unopposed(log_ratios) > 0)).any(
            0
        )
        tags_if_toxic = np.select(
            [has_indicator, log_ratios[0] > 0], [MARKED, UNKNOWN], PLAIN
        )
        return np.where(
            is_toxic[words.owners], tags_if_toxic[words.codes], PLAIN
        ).astype(np.int8)

    def _evidence(self, buckets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of each feature's counts under the toxic versus the neutral hypothesis."""
        lifted = self._totals * [1, _TOXIC_LIFT]
        clean_weight, toxic_weight = np.log(lifted / lifted.sum()) - np.log(
            self._totals / self._totals.sum()
        )
        return (
            self._uses[0][buckets] * clean_weight
            + self._uses[1][buckets] * toxic_weight
        )

    @staticmethod
    def _unopposed(log_ratios: np.ndarray) -> np.ndarray:
        """Zero out a prefix's log-likelihood ratio if it, a longer prefix or the whole word is known to be benign."""
        return log_ratios * np.logical_and.accumulate(log_ratios > _HARMLESS_EVIDENCE)


def _feature_buckets(words: Words) -> np.ndarray:
    return (extract_word_features(words) & np.uint64(_HASH_BUCKETS - 1)).astype(
        np.int64
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a bounded sample of texts and labels in a reproducible random order, without shuffling the corpus."""
    is_toxic = col("toxic")
    toxic, clean = (
        bounded_sample(labels.filter(cond), "doc_id", limits.documents)
        for cond in (is_toxic, ~is_toxic)
    )
    texts = docs.select("doc_id", clean_text("text").alias("text"))
    sampled = texts.join(broadcast(toxic.union(clean)), "doc_id").dropDuplicates(
        ["doc_id"]
    )
    with Workspace(docs.sparkSession, "toxicity-sample") as workspace:
        sampled = workspace.store(
            sampled.withColumns(
                {"bytes": octet_length("text"), "draw": F.hash("doc_id")}
            )
        )
        ranked = with_prefix_sum(
            sampled, ["toxic"], ["bytes", "doc_id"], col("bytes"), "before", workspace
        )
        within_limit = ranked.filter(
            col("before") + col("bytes") <= limits.text_bytes
        ).toArrow()
    return within_limit.sort_by([("draw", "ascending"), ("doc_id", "ascending")])


def _iter_batches(sample: pa.Table) -> Iterator[tuple[Words, pa.Table]]:
    start = 0
    for texts in iter_chunks(sample["text"].combine_chunks(), _BATCH_BYTES):
        yield Words.without_punctuation(texts), sample.slice(start, len(texts))
        start += len(texts)


def _span_tags(words: Words, spans: list[list[dict]]) -> np.ndarray:
    tags = np.full(len(words.codes), PLAIN, np.int8)
    starts, ends = words.character_offsets(np.stack([words.starts, words.ends]))
    for text_idx, text_spans in enumerate(spans):
        word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
        for span in text_spans:
            tags[word_slice][
                (starts[word_slice] < span["end"]) & (ends[word_slice] > span["start"])
            ] = MARKED
    return tags
