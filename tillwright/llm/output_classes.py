"""A class-factored output layer (Goodman, 2001), which avoids a softmax over the full vocabulary.

Each frequent id has its own symbol and the rest share the last symbol. Symbols are clustered into classes, and

    P(id) = P(class | context) * P(symbol | class, previous symbol) * P(id | symbol).

The network predicts the first factor. The other two, and the network's base logits, are estimated from counts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

CLUSTERING_PASSES = 12


def symbols_by_frequency(id_counts: np.ndarray, num_symbols: int) -> np.ndarray:
    """Map each id to a symbol: its frequency rank, capped at ``num_symbols - 1``."""
    ranks = np.empty(len(id_counts), np.int32)
    ranks[np.argsort(-id_counts, kind="stable")] = np.arange(len(id_counts))
    return np.minimum(ranks, num_symbols - 1)


@dataclass(frozen=True)
class OutputClasses:
    """Output layer tables, with probabilities as natural logs. Their size depends on the vocabulary, not the corpus."""

    symbol_of: np.ndarray
    class_of: np.ndarray
    id_given_symbol: np.ndarray
    symbol_given_class: np.ndarray
    class_logits: np.ndarray

    @classmethod
    def fit(
        cls,
        symbol_of: np.ndarray,
        id_counts: np.ndarray,
        bigram_counts: np.ndarray,
        num_classes: int,
    ) -> Self:
        """Fit the tables from id counts and symbol bigram counts, with Witten-Bell smoothing towards the unigrams."""
        smoothed = id_counts + 0.5
        symbol_counts = np.bincount(symbol_of, smoothed, len(bigram_counts))
        num_successors = np.count_nonzero(bigram_counts, axis=1)[:, None] + 1
        bigram_probs = (
            bigram_counts + num_successors * symbol_counts / symbol_counts.sum()
        ) / (bigram_counts.sum(axis=1, keepdims=True) + num_successors)
        class_of = _cluster_symbols(bigram_counts, num_classes)
        class_probs = bigram_probs @ np.eye(num_classes)[class_of]
        tables = (
            smoothed / symbol_counts[symbol_of],
            bigram_probs / np.maximum(class_probs[:, class_of], 1e-300),
            class_probs,
        )
        return cls(
            symbol_of,
            class_of,
            *(np.log(np.maximum(table, 1e-300)).astype(np.float32) for table in tables)
        )


def _cluster_symbols(bigram_counts: np.ndarray, num_classes: int) -> np.ndarray:
    """Cluster symbols by their distribution of preceding symbols, using k-means with Kullback-Leibler divergence."""
    class_of = np.arange(len(bigram_counts)) % num_classes
    for _ in range(CLUSTERING_PASSES):
        class_counts = bigram_counts @ np.eye(num_classes)[class_of] + 0.5
        class_of = (
            bigram_counts.T @ np.log(class_counts / class_counts.sum(axis=0))
        ).argmax(axis=1)
    return class_of
