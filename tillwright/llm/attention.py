"""NumPy forward and backward passes of a small causal self-attention model, run per task on batches of windows.

The model has one layer and one head. Each position attends to itself and to earlier positions in its window, with a
learned positional bias. The attention output is added to the position's embedding, passed through a ReLU, and projected
to logits for the next token's class. These are added to base logits supplied by the caller.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwright.llm.batches import strided_positions

# Default Adam decay rates and the epsilon that prevents division by zero (Kingma and Ba, 2015).
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8


@dataclass(frozen=True)
class Architecture:
    """Model dimensions: ``symbols`` embeddings of size ``width``, and ``classes`` output classes.

    Only the last ``stride`` positions of each ``window``-token window are scored, so every prediction has more than
    ``window - stride`` tokens of context.
    """

    symbols: int = 2048
    width: int = 8
    classes: int = 16
    window: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if (
            not 1 <= self.stride <= self.window
            or min(self.symbols, self.width, self.classes) < 2
        ):
            raise ValueError(
                "the stride must fit in the window, and symbols, width and classes must be at least 2"
            )

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """Weight matrix shapes by name. With one head, ``affinity`` combines the query and key projections."""
        return {
            "embedding": (self.symbols, self.width),
            "affinity": (self.width, self.width),
            "place_bias": (self.stride, self.window),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
        }

    def matrices(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight or gradient vector into named matrix views."""
        views, start = {}, 0
        for name, shape in self.shapes.items():
            views[name] = vector[start : start + math.prod(shape)].reshape(shape)
            start += views[name].size
        return views

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights with a zeroed output layer, so that training starts from the base logits."""
        size = sum(math.prod(shape) for shape in self.shapes.values())
        weights = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, size)
            .astype(np.float32)
        )
        for name in ("place_bias", "output"):
            self.matrices(weights)[name][:] = 0
        return weights


@dataclass(frozen=True)
class WindowBatch:
    """Per-window ``inputs``, next-token ``targets``, target mask (``scored``) and document index (``owners``)."""

    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray
    owners: np.ndarray


def window_batches(
    symbols: np.ndarray,
    offsets: np.ndarray,
    pad_symbol: int,
    arch: Architecture,
    batch_size: int,
    shuffle_rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of overlapping windows that score each token exactly once, padding documents with ``pad_symbol``."""
    target_starts, doc_indices = strided_positions(offsets, arch.stride)
    context_len = arch.window - arch.stride + 1
    padded = np.insert(symbols, np.repeat(offsets, arch.window), pad_symbol)
    window_starts = target_starts + (doc_indices + 1) * arch.window - context_len
    windows = np.lib.stride_tricks.sliding_window_view(padded, arch.window + 1)
    order = (
        np.arange(len(target_starts))
        if shuffle_rng is None
        else shuffle_rng.permutation(len(target_starts))
    )
    for batch_start in range(0, len(order), batch_size):
        idx = order[batch_start : batch_start + batch_size]
        tokens = windows[window_starts[idx]].astype(np.intp)
        remaining = offsets[doc_indices[idx] + 1] - target_starts[idx]
        yield WindowBatch(
            tokens[:, :-1],
            tokens[:, context_len:],
            np.arange(arch.stride) < remaining[:, None],
            doc_indices[idx],
        )


def fast_exp(values: np.ndarray) -> np.ndarray:
    """Approximate a constant multiple of exp to within 3% by writing float bits directly (Schraudolph, 1999).

    Overwrites its input. The approximation is positive and increasing, so a softmax built on it still sums to one, at a
    fraction of the cost.
    """
    np.clip(values, -40, 40, out=values)
    values *= np.float32(2**23 / math.log(2))
    values += np.float32(127 << 23)
    return values.astype(np.int32).view(np.float32)


class ForwardPass:
    """Activations for a batch of windows.

    ``odds`` holds a row of unnormalised class probabilities per scored position, and ``total`` holds the row sums.
    """

    def __init__(
        self,
        arch: Architecture,
        weights: np.ndarray,
        inputs: np.ndarray,
        base_logits: np.ndarray,
    ):
        self.shape = arch
        self.weights = weights
        self.inputs = inputs
        self.overlap = arch.window - arch.stride
        params = self.matrix = arch.matrices(weights)
        self.embedded = params["embedding"].take(inputs, axis=0)
        self.own = self.embedded[:, self.overlap :].reshape(-1, arch.width)
        self.queries = self._by_window(self.own @ params["affinity"])
        self.keys = np.ascontiguousarray(self.embedded.mT)

        scores = self.queries @ self.keys
        scores += params["place_bias"]
        self.attention = fast_exp(scores)
        self.attention *= np.tri(arch.stride, arch.window, self.overlap, weights.dtype)
        self.attention *= 1 / _row_sums(self.attention)

        self.mixed = (self.attention @ self.embedded).reshape(-1, arch.width)
        self.hidden = np.maximum(self.own + self.mixed @ params["value"], 0)
        logits = self.hidden @ params["output"]
        logits += base_logits
        self.odds = fast_exp(logits)
        self.total = _row_sums(self.odds)[:, 0]

    def probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return the probability of the given class at each position."""
        return self.odds.take(self._cells(classes)) / self.total

    def gradient(self, classes: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood of ``classes``, weighted by ``sample_weights``."""
        params = self.matrix
        width = self.shape.width
        gradient = np.zeros_like(self.weights)
        grads = self.shape.matrices(gradient)
        d_logits = self.odds * (sample_weights / self.total)[:, None]
        d_logits.ravel()[self._cells(classes)] -= sample_weights
        grads["output"][:] = self.hidden.T @ d_logits
        d_hidden = (d_logits @ params["output"].T) * (self.hidden > 0)
        grads["value"][:] = self.mixed.T @ d_hidden

        d_mixed = d_hidden @ params["value"].T
        d_scores = self._by_window(d_mixed) @ self.keys
        d_scores -= self._by_window(_row_sums(d_mixed * self.mixed))
        d_scores *= self.attention
        grads["place_bias"][:] = d_scores.sum(axis=0)
        d_queries = (d_scores @ self.embedded).reshape(-1, width)
        grads["affinity"][:] = self.own.T @ d_queries

        d_embedded = (
            self.attention.mT @ self._by_window(d_mixed) + d_scores.mT @ self.queries
        )
        d_embedded[:, self.overlap :] += self._by_window(
            d_hidden + d_queries @ params["affinity"].T
        )
        flat_indices = (
            np.arange(grads["embedding"].size)
            .reshape(-1, width)
            .take(self.inputs, axis=0)
        )
        # Avoid np.add.at: on arrays unpickled in a task, it takes longer than everything else combined.
        grads["embedding"].ravel()[:] = np.bincount(
            flat_indices.ravel(), d_embedded.ravel(), grads["embedding"].size
        )
        return gradient

    def _by_window(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(-1, self.shape.stride, rows.shape[-1])

    def _cells(self, classes: np.ndarray) -> np.ndarray:
        return np.arange(0, self.odds.size, self.shape.classes) + classes


class Adam:
    """Adam optimiser that updates its own copy of the weights."""

    def __init__(self, weights: np.ndarray, rate: float):
        self.weights = weights.copy()
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimisation step for the given gradient."""
        self._steps += 1
        self._mean += (1 - MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - SQUARE_DECAY**self._steps)
            / (1 - MEAN_DECAY**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + EPSILON)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis, keeping the dimension. For short rows, a matmul with ones is much faster than ``sum``."""
    length = values.shape[-1]
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *values.shape[:-1], 1
    )
