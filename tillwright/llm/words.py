"""Vectorised word splitting and hashing for batches of text, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwright.llm.batches import pack, unpack

# The two multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Words up to this many bytes are hashed eight bytes at a time across the whole batch, and longer ones individually.
SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word i is data[edges[2 * i]:edges[2 * i + 1]], and text j has the words from bounds[j] up to bounds[j + 1]."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool) -> "Words":
        """Split on ASCII whitespace (space, and tab to carriage return), optionally lowercasing ASCII letters."""
        texts = texts.cast(pa.string())
        # Pad with eight spaces to separate the texts and keep eight-byte reads in bounds.
        data, offsets = unpack(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts) if lower else texts, "", " " * 8
            )
        )
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(data, edges, np.searchsorted(edges, offsets) // 2)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        return pack(self.data, np.append(self.edges, len(self.data))).take(
            np.arange(0, len(self.edges), 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return _hash_spans(self.data, self.edges[0::2], self.edges[1::2])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a string or binary column."""
    data, offsets = unpack(strings)
    return _hash_spans(np.pad(data, (0, 8)), offsets[:-1], offsets[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers in place."""
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. ``data`` must have at least eight bytes of padding after the last span."""
    windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def read_uint64(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Read a uint64 at each position, shifting out any bytes past the end of the span."""
        return windows[positions] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)

    lengths = ends - starts
    hashes = mix64(
        lengths.view(np.uint64) * HASH_MULTIPLIERS[0] ^ read_uint64(starts, lengths)
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD_BYTES, 8):
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_uint64(starts[pending] + offset, lengths[pending] - offset)
        )
        pending = pending[lengths[pending] > offset + 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes
