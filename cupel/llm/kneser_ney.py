"""Task-side interpolated modified Kneser-Ney smoothing over the n-gram tables defined in `grams`.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import fsum

import numpy as np

from cupel.llm.grams import (
    CODE_MASK,
    is_hashed,
    compute_ngram_keys,
    factorize_keys,
    sum_in_place,
    sum_by_ngram,
)
from cupel.llm.memory import release_memory

_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4.

    Falls back to standard defaults when the data is too sparse for the estimate.
    """
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def get_hashed_contexts(trigrams: np.ndarray) -> np.ndarray:
    """Return the distinct contexts that end in a hashed word, one per distinct predecessor of that word."""
    return sum_in_place(trigrams[:2, is_hashed(trigrams[0])], 2)


@dataclass(frozen=True)
class Smoothing:
    """Parameters shared by all shards: the `discounts` for orders 1 to 3, the continuation count of each coded word
    (`predecessors`), the number of distinct `bigrams`, and the probability of an `unseen` word.
    """

    discounts: Sequence[Sequence[float]]
    predecessors: np.ndarray
    bigrams: int
    unseen: float

    @classmethod
    def of(
        cls,
        continuation_counts: np.ndarray,
        count_of_counts: Sequence[Mapping[int, int]],
    ) -> "Smoothing":
        """Estimate the parameters. `count_of_counts` holds the histograms for hashed words, bigrams and trigrams."""
        word_hist = Counter(count_of_counts[0]) + Counter(
            continuation_counts[continuation_counts > 0].tolist()
        )
        discounts = [
            estimate_discounts(hist) for hist in (word_hist, *count_of_counts[1:])
        ]
        total = sum(count * num_words for count, num_words in word_hist.items())
        discount_mass = fsum(
            discounts[0][min(count, 3)] * num_words
            for count, num_words in word_hist.items()
        )
        return cls(
            discounts,
            continuation_counts,
            total,
            (discount_mass / total if total else 1) / (word_hist.total() + 1),
        )

    def unigram(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities for the given continuation counts (numbers of distinct predecessors)."""
        applied_discounts = np.take(self.discounts[0], continuation_counts, mode="clip")
        return (continuation_counts - applied_discounts) / max(
            self.bigrams, 1
        ) + self.unseen


class NgramLevel:
    """The n-grams of one order and their counts. Input must be sorted by key and hold all n-grams of each context."""

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, discounts: Sequence[float]
    ):
        self._contexts, context_indices = factorize_keys(compute_ngram_keys(grams[:-1]))
        totals = np.bincount(context_indices, counts)
        applied_discounts = np.take(discounts, counts, mode="clip")
        self._passed_on = np.bincount(context_indices, applied_discounts) / totals
        self._own_share = np.subtract(counts, applied_discounts, out=applied_discounts)
        self._own_share /= totals[context_indices]
        del context_indices, totals
        self.keys = compute_ngram_keys(grams)

    def interpolate(
        self, grams: np.ndarray, lower_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with its lower-order probability."""
        prob = _lookup_sorted(
            self.keys, self._own_share, compute_ngram_keys(grams), missing=0.0
        )
        return (
            prob
            + _lookup_sorted(
                self._contexts,
                self._passed_on,
                compute_ngram_keys(grams[:-1]),
                missing=1.0,
            )
            * lower_prob
        )


class Shard:
    """N-gram counts for a subset of contexts, built from streams of tables. Only one order is unpacked at a time.

    `trigrams` hold raw counts. `bigrams` hold the continuation counts of the bigram and, if hashed, its last word.
    """

    def __init__(
        self,
        bigrams: Iterable[np.ndarray],
        trigrams: Iterable[np.ndarray],
        smoothing: Smoothing,
    ):
        self._smoothing = smoothing
        table = sum_by_ngram(trigrams, 3)
        self._by_word = np.unique(
            compute_ngram_keys(get_hashed_contexts(table)[:1]), return_counts=True
        )
        self._third = NgramLevel(table[:3], table[3], smoothing.discounts[2])
        del table
        release_memory()
        table = sum_by_ngram(bigrams, 2)
        self._second = NgramLevel(table[:2], table[2], smoothing.discounts[1])
        self._by_bigram = self._second.keys, table[3].copy()

    def costs(self, trigrams: np.ndarray) -> np.ndarray:
        """Return a cost per trigram. The costs of a whole text sum to its negative log-likelihood.

        A shard only has the unigram probability of `w` if it contains the bigram `v w`. Otherwise that probability
        is just a factor of the trigram's, so it is divided out here and applied in the next trigram, where `w` is `v`.
        """
        bigrams = trigrams[::2]
        unigram_prob = self._unigrams(bigrams, *self._by_bigram)
        trigram_prob = self._third.interpolate(
            trigrams, self._second.interpolate(bigrams, unigram_prob)
        )
        return -np.log(
            trigram_prob / unigram_prob * self._unigrams(trigrams[:1], *self._by_word)
        )

    def _unigrams(
        self, grams: np.ndarray, keys: np.ndarray, hashed_counts: np.ndarray
    ) -> np.ndarray:
        counts = self._smoothing.predecessors[grams[-1] & CODE_MASK]
        hashed = np.flatnonzero(is_hashed(grams[-1]))
        counts[hashed] = _lookup_sorted(
            keys,
            hashed_counts,
            compute_ngram_keys(grams.take(hashed, axis=1)),
            missing=0,
        )
        return self._smoothing.unigram(counts)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, missing: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), missing)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], missing)
