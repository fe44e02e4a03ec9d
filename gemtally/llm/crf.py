"""A linear-chain conditional random field (CRF) that tags words as plain (0) or marked (1).

A word's score is the sum of hashed feature weights: the word, its prefixes and its two neighbours. The
forward and backward passes are parallel prefix products of 2 x 2 matrices, so a whole chunk of texts
needs a logarithmic number of array operations regardless of the length of its longest text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from gemtally.llm.words import Words, mix_hashes

PLAIN, MARKED, UNKNOWN = 0, 1, -1

_BUCKETS = 1 << 20
_PREFIX_BYTES = (8, 7, 6, 5, 4, 3)
# Probabilities saturate beyond this score, and clipping to it keeps the products from overflowing.
_SCORE_LIMIT = 40.0


def extract_word_features(words: Words) -> np.ndarray:
    """Return feature hashes with one column per vocabulary entry: the word, then its prefixes, longest first."""
    leading_bytes = words.vocabulary.astype("S8").view("<u8")
    prefixes = (
        mix_hashes(mix_hashes(leading_bytes << np.uint64(64 - 8 * n)) + np.uint64(n))
        for n in _PREFIX_BYTES
    )
    return np.stack([words.vocabulary_hashes, *prefixes])


@dataclass(frozen=True)
class Chain:
    """Feature buckets for a chunk of texts. Each distinct word is a column of ``spelling`` and ``as_neighbour``."""

    spelling: np.ndarray
    as_neighbour: np.ndarray
    codes: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Chain":
        context_hashes = mix_hashes(
            words.vocabulary_hashes + np.array([[1], [2]], np.uint64)
        )
        features = extract_word_features(words), context_hashes
        buckets = (
            (hashes & np.uint64(_BUCKETS - 1)).astype(np.int32) for hashes in features
        )
        return cls(*buckets, words.codes, words.opens_text)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = weights[self.spelling].sum(0)[self.codes]
        is_same_text = ~self.opens_text[1:]
        prev_weights, next_weights = weights[self.as_neighbour]
        scores[1:] += prev_weights[self.codes[:-1]] * is_same_text
        scores[:-1] += next_weights[self.codes[1:]] * is_same_text
        return scores

    def gradient(self, score_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active buckets and their weight gradients, given the gradient with respect to each word score."""
        vocab_size = self.spelling.shape[1]
        is_same_text = ~self.opens_text[1:]
        feature_grads = [
            np.tile(
                np.bincount(self.codes, score_grad, vocab_size), len(self.spelling)
            ),
            np.bincount(self.codes[:-1], score_grad[1:] * is_same_text, vocab_size),
            np.bincount(self.codes[1:], score_grad[:-1] * is_same_text, vocab_size),
        ]
        buckets, inverse = np.unique(
            np.concatenate([self.spelling, self.as_neighbour]).ravel(),
            return_inverse=True,
        )
        return buckets, np.bincount(inverse, np.concatenate(feature_grads))


@dataclass(frozen=True)
class Crf:
    """A CRF model. ``transitions[i, j]`` scores tag ``j`` after tag ``i``. Each text's start state is ``PLAIN``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Chain, np.ndarray]],
        steps: int = 400,
        learning_rate: float = 0.5,
    ) -> "Crf":
        """Maximise the likelihood of the tags with AdaGrad, using one chain per step and each chain at least once.

        ``UNKNOWN`` tags are marginalised out. A model trained without marked words marks nothing.
        """
        examples = [(chain, tags) for chain, tags in examples if len(tags)]
        num_marked, num_plain = (
            sum(np.count_nonzero(tags == tag) for _, tags in examples)
            for tag in (MARKED, PLAIN)
        )
        prior = np.log(num_marked / (num_plain + 1)) if num_marked else -_SCORE_LIMIT
        model = cls(np.zeros(_BUCKETS), np.array([[0.0, prior], [0.0, prior]]))
        weight_grad_sq_sum = np.ones(_BUCKETS)
        transition_grad_sq_sum = np.ones((2, 2))
        for step in range(max(steps, len(examples)) if num_marked else 0):
            chain, tags = examples[step % len(examples)]
            pair_grad = model.pair_marginals(chain, tags) - model.pair_marginals(chain)
            (buckets, weight_grad), transition_grad = chain.gradient(
                pair_grad[:, MARKED].sum(0)
            ), pair_grad.sum(2)
            weight_grad_sq_sum[buckets] += weight_grad**2
            transition_grad_sq_sum += transition_grad**2
            model.weights[buckets] += (
                learning_rate * weight_grad / np.sqrt(weight_grad_sq_sum[buckets])
            )
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def marginals(self, chain: Chain) -> np.ndarray:
        """Return the probability that each word is marked, given its full text."""
        return self.pair_marginals(chain)[:, MARKED].sum(0).clip(0, 1)

    def pair_marginals(
        self, chain: Chain, tags: np.ndarray | None = None
    ) -> np.ndarray:
        """Return probabilities ``[i, j, t]`` of tag ``i`` before word ``t`` and ``j`` on it, given known ``tags``."""
        factors = np.repeat(
            np.exp(self.transitions)[:, :, None], len(chain.codes), axis=2
        )
        factors[:, MARKED] *= np.exp(
            chain.scores(self.weights).clip(-_SCORE_LIMIT, _SCORE_LIMIT)
        )
        if tags is not None:
            factors *= np.stack([tags != MARKED, tags != PLAIN])
        # Identical rows make each text's first factor independent of the previous text.
        text_starts = np.flatnonzero(chain.opens_text)
        factors[MARKED][:, text_starts] = factors[PLAIN][:, text_starts]
        forward = _forward_messages(factors)
        backward = _forward_messages(factors.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
        pair_scores = forward[:, None] * factors * backward[None]
        pair_scores[PLAIN][:, text_starts] += pair_scores[MARKED][:, text_starts]
        pair_scores[MARKED][:, text_starts] = 0
        return pair_scores / pair_scores.sum((0, 1))


def _forward_messages(factors: np.ndarray) -> np.ndarray:
    """Return messages whose column ``t`` is proportional to ``[1, 1]`` times all ``factors[:, :, s]`` for ``s < t``."""
    count = factors.shape[2]
    messages = np.ones((2, count))
    if count > 1:
        even = factors[:, :, 0 : count - 1 : 2]
        odd = factors[:, :, 1::2]
        products = even[:, :1] * odd[:1] + even[:, 1:] * odd[1:]
        products /= products.sum((0, 1))
        messages[:, 0::2] = _forward_messages(
            np.concatenate([products, factors[:, :, count - count % 2 :]], axis=2)
        )
        even_messages = messages[:, 0 : count - 1 : 2]
        odd_messages = even_messages[0] * even[0] + even_messages[1] * even[1]
        messages[:, 1::2] = odd_messages / odd_messages.sum(0)
    return messages
