"""MinHash signatures and BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwright.llm.batches import lengths_to_offsets, pack
from tillwright.llm.words import Words, mix64

# Signatures keep 16 bits of each minimum. Collisions only overestimate similarity, so they cause no false negatives.
HASH_DTYPE = np.dtype("<u2")
SHINGLE_BATCH_SIZE = 512
POSTERIOR_POINTS = 4000


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default ``bands`` and ``band_rows``, a pair at exactly 75% shares no band with probability 2e-6, and a pair
    at 80% with 5e-9. Candidates are compared ``batch_hashes`` hashes at a time. Each batch gets an equal share of
    ``miss_probability`` and prunes the pairs whose posterior probability of reaching the threshold is below that share.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    batch_hashes: int = 24
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows, self.batch_hashes) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "all sizes must be positive, and the similarity a percentage above zero"
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_rows

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's ``n_shingles``, a 128-bit ``fingerprint`` of its shingle set, and its ``signature``."""
        words = Words.of(texts, lower=True)
        word_hashes = words.hashes()
        # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
        ngram_hashes = [word_hashes]
        for length in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(ngram_hashes[-1][:-1] * np.uint64(3) + word_hashes[length:])
            )
        sizes, fingerprints, signatures = [], [], []
        for start, end in pairwise(words.bounds.tolist()):
            length = max(1, min(self.shingle_words, end - start))
            shingles = _distinct(ngram_hashes[length - 1][start : end - length + 1])
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            signatures.append(self._signature(shingles).tobytes())
        return {
            "n_shingles": pa.array(sizes),
            "fingerprint": pa.array(fingerprints),
            "signature": pa.array(signatures),
        }

    def plausible(
        self, left: np.ndarray, right: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the candidate pairs (row indices into two signature matrices) not pruned by any batch of hashes."""
        matches, start = np.zeros(len(pairs), np.int32), 0
        for end, min_matches in self.matches_needed.items():
            if not len(pairs):
                break
            matches += np.count_nonzero(
                left[pairs[:, 0], start:end] == right[pairs[:, 1], start:end], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first fully matching band for each row of two signature matrices."""
        equal = left == right
        return reduce(
            np.logical_and,
            (equal[:, row :: self.band_rows] for row in range(self.band_rows)),
        ).argmax(axis=1)

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by the number of hashes compared after each batch.

        Under a uniform prior, m matches among n hashes give the similarity a Beta(m + 1, n - m + 1) posterior.
        """
        similarity = (np.arange(POSTERIOR_POINTS) + 0.5) / POSTERIOR_POINTS
        meets_threshold = similarity >= self.percent / 100 - 1 / POSTERIOR_POINTS
        min_matches = {}
        batch_ends = [
            *range(self.batch_hashes, self.hashes, self.batch_hashes),
            self.hashes,
        ]
        for n_compared in batch_ends:
            matches = np.arange(n_compared + 1)[:, None]
            log_density = matches * np.log(similarity) + (
                n_compared - matches
            ) * np.log1p(-similarity)
            density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
            posterior = density[:, meets_threshold].sum(axis=1) / density.sum(axis=1)
            min_matches[n_compared] = int(
                np.argmax(posterior >= self.miss_probability / len(batch_ends))
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle ids, using dictionary encoding to avoid hash collisions.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = Words.of(texts, lower=True)
        width = self.shingle_words
        word_ids = pc.dictionary_encode(words.spellings()).indices.to_numpy()
        padded = np.insert(word_ids, words.bounds[1:].repeat(width), -1)
        lengths = np.diff(words.bounds)
        offsets = lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
        doc_starts = words.bounds[:-1] + width * np.arange(len(lengths))
        starts = np.arange(offsets[-1]) + (doc_starts - offsets[:-1]).repeat(
            np.diff(offsets)
        )
        shingles = np.lib.stride_tricks.sliding_window_view(padded, width)[
            starts
        ].ravel()
        shingle_ids = pc.dictionary_encode(
            pack(shingles, width * np.arange(len(starts) + 1))
        ).indices.to_numpy()
        return [
            _distinct(shingle_ids[start:end])
            for start, end in pairwise(offsets.tolist())
        ]

    def linked(self, shingle_sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        in_left_set = np.zeros(sizes.sum(), bool)
        overlaps = []
        for left_idx, group in groupby(pairs.tolist(), itemgetter(0)):
            in_left_set[shingle_sets[left_idx]] = True
            overlaps += [
                np.count_nonzero(in_left_set.take(shingle_sets[right_idx]))
                for _, right_idx in group
            ]
            in_left_set[shingle_sets[left_idx]] = False
        overlaps = np.array(overlaps, np.int64)
        return pairs[
            (overlaps > 0)
            & (100 * overlaps >= self.percent * (sizes[pairs].sum(axis=1) - overlaps))
        ]

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None]
                * odd_hashes[start : start + SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype(HASH_DTYPE)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers. Each permutes the odd 32-bit integers, which suffices for already hashed inputs."""
        return (
            np.random.default_rng(self.seed).integers(0, 2**32, self.hashes, np.uint32)
            | 1
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    ]
