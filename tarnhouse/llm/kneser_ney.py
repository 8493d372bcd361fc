"""A pair of interpolated Kneser-Ney bigram models, one per class, that share their backoff counts.

For each class, with discount D and the discounted probability mass as the backoff weight:

    P(word | previous) = max(count(previous, word) - D, 0) / count(previous) + weight * P(word)
    P(word) = max(contexts(word) - D, 0) / all contexts + weight * P_shared(word)

`contexts` is a word's continuation count (the number of distinct words that precede it), and
P_shared is its add-one smoothed continuation probability, pooled over both classes.

Independently fitted models would differ on every rare n-gram by chance, and that noise would mask
the few discriminative n-grams. A class therefore uses its own count only where the classes differ
significantly. Otherwise the pooled count is split between the classes: a bigram uses the class
proportions of its last word, a word uses those of its stem, and a stem uses the overall ones.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from tarnhouse.llm.words import lookup_indices

# Words are represented as 64-bit hashes. Words with the same stem differ only in these low bits.
SUFFIX_BITS = 32
# Start-of-sequence token, used as the context of the first word.
START = np.uint64(0)

_DISCOUNT = 0.75
# Minimum G-test statistic and rate ratio for a difference between classes to be significant.
_MIN_EVIDENCE = 12.0
_MIN_RATIO = 8.0


@dataclass(frozen=True)
class ClassModels:
    """Fitted bigram models for both classes.

    The probability and weight arrays have one row per class. Their last column represents an
    out-of-vocabulary word or bigram.

    `bigrams` is sorted for binary search, which avoids building a hash table on every worker.
    """

    words: pd.Index
    word_probabilities: np.ndarray
    backoff_weights: np.ndarray
    bigrams: np.ndarray
    bigram_probabilities: np.ndarray

    @classmethod
    def from_counts(cls, words: pa.Table, bigrams: pa.Table) -> Self:
        """Build the models from words (word, n0, n1, followers) and bigrams (previous, word, n0, n1).

        Words are given as hashes. In `words`, n0 and n1 are the continuation counts per class, and
        `followers` is the total count of bigrams starting with the word, even those not in `bigrams`.
        """
        vocab = pd.Index(_hashes(words, "word"))
        continuation_counts = np.pad(_class_counts(words), [(0, 0), (0, 1)])
        pooled = continuation_counts.sum(axis=0)
        priors = (continuation_counts.sum(axis=1, keepdims=True) + 1) / (
            pooled.sum() + 2
        )
        _, stem_ids = np.unique(
            np.append(vocab, START) >> SUFFIX_BITS, return_inverse=True
        )
        stem_counts = np.stack(
            [np.bincount(stem_ids, row)[stem_ids] for row in continuation_counts]
        )
        word_shares = _estimate_class_shares(
            continuation_counts, _estimate_class_shares(stem_counts, priors)
        )
        # Rescale each class to the pooled size so that D has the same effect in both.
        scaled = pooled * word_shares / priors
        discounted = np.maximum(scaled - _DISCOUNT, 0) / np.maximum(
            scaled.sum(axis=1, keepdims=True), 1
        )
        shared_probs = (pooled + 1) / (pooled + 1).sum()
        word_probabilities = (
            discounted + (1 - discounted.sum(axis=1, keepdims=True)) * shared_probs
        )

        prev_ids, word_ids = (
            vocab.get_indexer(_hashes(bigrams, column))
            for column in ("previous", "word")
        )
        in_vocab = (prev_ids >= 0) & (word_ids >= 0)
        prev_ids, word_ids = prev_ids[in_vocab], word_ids[in_vocab]
        counts = _class_counts(bigrams)[:, in_vocab]
        scaled = (
            counts.sum(axis=0)
            * _estimate_class_shares(counts, word_shares[:, word_ids])
            / priors
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(prev_ids, row, len(pooled)) for row in values])

        pruned_counts = np.append(words["followers"].to_numpy(), 0) - sum_by_context(
            counts
        ).sum(axis=0)
        totals = np.maximum(sum_by_context(scaled) + pruned_counts, 1)
        discounted = np.maximum(scaled - _DISCOUNT, 0) / totals[:, prev_ids]
        backoff_weights = 1 - sum_by_context(discounted)
        bigram_keys = prev_ids << 32 | word_ids
        order = np.argsort(bigram_keys)
        discounted = np.pad(discounted.take(order, axis=1), [(0, 0), (0, 1)])
        return cls(
            vocab, word_probabilities, backoff_weights, bigram_keys[order], discounted
        )

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index of each word hash, or -1 if it is out of vocabulary."""
        return self.words.get_indexer(hashes)

    def probabilities(self, prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return P(word | previous) for each class, given word indices from `places`."""
        bigram_keys, inverse = np.unique(prev_ids << 32 | word_ids, return_inverse=True)
        bigram_ids = lookup_indices(self.bigrams, bigram_keys)[inverse]
        bigram_probs = self.bigram_probabilities.take(bigram_ids, axis=1)
        unigram_probs = self.word_probabilities.take(word_ids, axis=1)
        return (
            bigram_probs + self.backoff_weights.take(prev_ids, axis=1) * unigram_probs
        )


def _estimate_class_shares(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return observed class proportions where they differ significantly, and `expected` elsewhere."""
    observed = counts / np.maximum(counts.sum(axis=0), 1)
    lift = observed / np.maximum(expected, 1e-12)
    g_statistic = 2 * (counts * np.log(np.maximum(lift, 1e-12))).sum(axis=0)
    is_significant = (g_statistic >= _MIN_EVIDENCE) & (
        lift.max(axis=0) >= _MIN_RATIO * lift.min(axis=0)
    )
    return np.where(is_significant, observed, expected)


def _hashes(table: pa.Table, column: str) -> np.ndarray:
    return table[column].to_numpy().view(np.uint64)


def _class_counts(table: pa.Table) -> np.ndarray:
    return np.stack([table["n0"].to_numpy(), table["n1"].to_numpy()]).astype(np.float64)
