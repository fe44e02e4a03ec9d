"""Licence detection using a trained paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph to a licence
family or the unknown class. Positive examples are augmented copies of each family's templates. Negative
examples are ordinary corpus paragraphs, statements of unsupported licences and sentences that only mention
licences. A temperature and an offset for the unknown class are then calibrated on held-out examples.
A prediction is confirmed if the paragraph also contains most of the bigrams of one of that family's templates.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    explode,
    length,
    lit,
    transform,
    xxhash64,
)

from gemtally.functions.columns import record
from gemtally.llm.frames import bounded_sample, with_struct_fields
from gemtally.llm.licence_texts import (
    FAMILIES,
    HARD_NEGATIVES,
    STATEMENTS,
    LicenceFamily,
)
from gemtally.llm.tasks import clean_text, map_chunks
from gemtally.llm.words import HashLookup, Lists, Words, sizes_to_offsets, to_list_array

UNKNOWN = "unknown"

_FINDINGS_SCHEMA = "array<struct<start bigint, end bigint, family string, probability double, similarity double, confirmed boolean>>"
_MIN_SIMILARITY = 0.8
# Minimum number of bigrams for a template fragment, such as one wrapped line, to count as a full match.
_PIECE_BIGRAMS = 10
_EXAMPLES_PER_FAMILY = 250
_MAX_EXAMPLE_LENGTH = 2_000
_HOLDOUT_FRACTION = 0.25


@dataclass(frozen=True)
class ParagraphFeatures:
    """Distinct feature indices (``features``) and bigram count (``bigrams``) for each paragraph."""

    features: Lists
    bigrams: np.ndarray


class Templates:
    """Index of all licence templates. Their unigrams and bigrams form the classifier's vocabulary."""

    def __init__(self, families: Sequence[LicenceFamily]) -> None:
        self._classes = np.repeat(
            np.arange(1, len(families) + 1),
            [len(family.templates) for family in families],
        )
        texts = pa.array(
            [template for family in families for template in family.templates]
        )
        words = Words.without_punctuation(texts)
        unigrams, bigrams = (
            np.unique(words.shingles(width).values) for width in (1, 2)
        )
        self._lookups = (
            (1, HashLookup(unigrams), 0),
            (2, HashLookup(bigrams), len(unigrams)),
        )
        self.feature_count = len(unigrams) + len(bigrams)
        features = self.describe(texts).features
        self._has_bigram = np.zeros((self.feature_count, len(texts)), bool)
        self._has_bigram[features.values, features.owners] = features.values >= len(
            unigrams
        )
        self._sizes = self._has_bigram.sum(0)

    def describe(self, paragraphs: pa.Array) -> ParagraphFeatures:
        words = Words.without_punctuation(paragraphs)
        packed_keys = []
        for width, lookup, feature_offset in self._lookups:
            ngrams = words.shingles(width)
            positions, features = lookup.find(ngrams.values)
            packed_keys.append(
                ngrams.owners[positions] * self.feature_count
                + feature_offset
                + features
            )
        paragraph_indices, features = np.divmod(
            np.unique(np.concatenate(packed_keys)), self.feature_count
        )
        return ParagraphFeatures(
            Lists(
                features,
                np.searchsorted(paragraph_indices, np.arange(len(paragraphs) + 1)),
            ),
            ngrams.sizes,
        )

    def similarity(
        self, paragraphs: ParagraphFeatures, index: int, class_id: int | None = None
    ) -> float:
        """Return the highest fraction of a template's bigrams found in a paragraph, optionally within one class."""
        overlaps = self._has_bigram[paragraphs.features[index]].sum(0)
        scores = overlaps / np.clip(
            self._sizes, 1, max(paragraphs.bigrams[index], _PIECE_BIGRAMS)
        )
        return float(
            scores.max()
            if class_id is None
            else scores[self._classes == class_id].max()
        )


@dataclass(frozen=True)
class LicenceClassifier:
    """Paragraph classifier. Class 0 is unknown, class ``i`` is ``labels[i]``; ``weights`` has one row per feature."""

    labels: tuple[str, ...]
    templates: Templates
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Sequence[LicenceFamily] = FAMILIES,
        sample_paragraphs: int = 3_000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LicenceClassifier":
        """Train and calibrate, sampling up to ``sample_paragraphs`` lines of ``docs``, if any, as negative examples."""
        templates = Templates(families)
        rng = random.Random(0)
        sampled = _sample_paragraphs(
            docs.select(id_column, text_column).toDF("id", "text"), sample_paragraphs
        )
        sample_features = templates.describe(pa.array(sampled, pa.string()))
        negatives = [
            text
            for i, text in enumerate(sampled)
            if templates.similarity(sample_features, i) < 0.5
        ]
        examples = list(_generate_training_examples(families, negatives, rng))
        rng.shuffle(examples)

        def featurize(subset: list[tuple[str, int]]) -> tuple[Lists, np.ndarray]:
            texts, classes = zip(*subset)
            return templates.describe(pa.array(texts)).features, np.array(classes)

        holdout_size = int(len(examples) * _HOLDOUT_FRACTION)
        params = _fit_logistic_regression(
            docs.sparkSession,
            *featurize(examples[holdout_size:]),
            templates.feature_count,
        )
        labels = (UNKNOWN, *(family.label for family in families))
        return cls(labels, templates, *params)._calibrated(
            *featurize(examples[:holdout_size])
        )

    def probabilities(self, features: Lists) -> np.ndarray:
        return _softmax(self._logits(features))

    def findings(self, texts: pa.Array, separator: str) -> pa.Array:
        """Return, for each text, the paragraphs whose predicted class is a licence family."""
        split = pc.split_pattern(texts, separator)
        text_indices = pc.list_parent_indices(split).to_numpy()
        flat = split.flatten()
        lengths = pc.utf8_length(flat).to_numpy()
        starts = sizes_to_offsets(lengths + len(separator))[:-1]
        starts -= starts[np.searchsorted(text_indices, text_indices)]

        paragraphs = self.templates.describe(flat)
        probabilities = self.probabilities(paragraphs.features)
        matches = np.flatnonzero(probabilities.argmax(1))
        classes = probabilities[matches].argmax(1)
        similarities = np.array(
            [
                self.templates.similarity(paragraphs, *pair)
                for pair in zip(matches, classes)
            ],
            float,
        )
        return to_list_array(
            text_indices[matches],
            len(texts),
            start=starts[matches],
            end=starts[matches] + lengths[matches],
            family=pa.array(self.labels).take(classes),
            probability=probabilities[matches, classes],
            similarity=similarities,
            confirmed=similarities >= _MIN_SIMILARITY,
        )

    def _logits(self, features: Lists) -> np.ndarray:
        logits = np.tile(self.intercepts, (len(features), 1))
        has_features = features.sizes > 0
        logits[has_features] += np.add.reduceat(
            self.weights[features.values], features.bounds[:-1][has_features]
        )
        return logits

    def _calibrated(self, features: Lists, classes: np.ndarray) -> "LicenceClassifier":
        """Return a copy calibrated with the temperature and unknown-class offset that minimize log loss."""
        logits = self._logits(features)
        is_unknown = np.arange(len(self.labels)) == 0

        def log_loss(params: tuple[float, float]) -> float:
            temperature, offset = params
            probabilities = _softmax(logits / temperature + offset * is_unknown)
            return -np.log(
                probabilities[np.arange(len(classes)), classes] + 1e-12
            ).mean()

        temperature, offset = min(
            product(np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17)), key=log_loss
        )
        intercepts = self.intercepts / temperature + offset * is_unknown
        return replace(self, weights=self.weights / temperature, intercepts=intercepts)


def with_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    text_column: str = "text",
    separator: str = "\n",
) -> DataFrame:
    """Add or replace the ``findings``, ``families``, ``licence`` and ``probability`` columns.

    Every paragraph is classified, with no truncation or shuffle. ``findings`` lists the paragraphs predicted to
    state a licence, with half-open offsets in code points. ``families`` lists the confirmed families, and ``licence``
    is the most probable one, with ties going to the name that sorts last. If no finding is confirmed, as for null
    and empty texts, ``licence`` is ``unknown`` and ``probability`` is null. Duplicate rows get identical results,
    and empty input returns an empty result.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    findings = map_chunks(
        clean_text(text_column),
        lambda texts: broadcast_classifier.value.findings(texts, separator),
        _FINDINGS_SCHEMA,
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    best = array_max(
        transform(
            confirmed,
            lambda x: record(probability=x["probability"], family=x["family"]),
        )
    )
    summary_columns = {
        "families": array_sort(array_distinct(confirmed["family"])),
        "licence": coalesce(best["family"], lit(UNKNOWN)),
        "probability": best["probability"],
    }
    return with_struct_fields(docs, record(findings=findings)).withColumns(
        summary_columns
    )


def _sample_paragraphs(docs: DataFrame, limit: int) -> list[str]:
    lines = bounded_sample(docs, "id", limit).select(
        explode(F.split(clean_text("text"), "\n")).alias("line")
    )
    valid_lines = lines.filter(
        length("line").between(1, _MAX_EXAMPLE_LENGTH)
    ).distinct()
    return [
        row.line for row in valid_lines.orderBy(xxhash64("line")).limit(limit).collect()
    ]


def _generate_training_examples(
    families: Sequence[LicenceFamily], negatives: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield ``(text, class)`` pairs: augmented templates for each family, and negatives for the unknown class."""
    filler = [text for text in negatives if text.split()] or list(HARD_NEGATIVES)

    def sample_word() -> str:
        return rng.choice(rng.choice(filler).split())

    def augment(template: str) -> str:
        words = template.split()
        if len(words) > 2 * _PIECE_BIGRAMS and rng.random() < 0.5:
            start = rng.randrange(len(words) - _PIECE_BIGRAMS)
            words = words[
                start : start + rng.randint(_PIECE_BIGRAMS + 1, 2 * _PIECE_BIGRAMS)
            ]
        if len(words) > _PIECE_BIGRAMS and rng.random() < 0.3:
            words[rng.randrange(len(words))] = sample_word()
        prefix, suffix = (
            rng.choice(filler) if rng.random() < 0.25 else "" for _ in range(2)
        )
        return " ".join([prefix, *words, suffix])

    for class_id, family in enumerate(families, start=1):
        pools = [
            pool
            for pool in (family.templates, family.templates, family.passages)
            if pool
        ]
        yield from (
            (augment(rng.choice(rng.choice(pools))), class_id)
            for _ in range(_EXAMPLES_PER_FAMILY)
        )
    yield from ((text, 0) for text in negatives)
    for _ in range(_EXAMPLES_PER_FAMILY):
        name_suffix = rng.choice(
            [
                "",
                " License",
                " Public License",
                f" License, Version {rng.randint(1, 4)}.0",
            ]
        )
        yield augment(rng.choice(STATEMENTS).format(sample_word() + name_suffix)), 0
        yield augment(rng.choice(HARD_NEGATIVES)), 0
        yield sample_word(), 0


def _fit_logistic_regression(
    spark: SparkSession, features: Lists, classes: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        SparseVector(num_features, features[i], np.ones(size))
        for i, size in enumerate(features.sizes)
    )
    examples = spark.createDataFrame(
        list(zip(vectors, classes.tolist())), ["features", "label"]
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    # A few thousand examples fit in one partition, and a single task sums the gradients in a deterministic order.
    model = estimator.fit(examples.coalesce(1))
    return model.coefficientMatrix.toArray().T.copy(), model.interceptVector.toArray()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)
