"""Canonical, length-limited Huffman coding of token ids, vectorised over batches of documents."""

from functools import cached_property

import numpy as np

from tillwright.llm.batches import lengths_to_offsets, strided_positions

# A code plus up to seven bits of padding still fits in 32 bits, and the decoding table stays within 64 MB.
MAX_CODE_LENGTH = 24
LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits using package-merge (Larmore and Hirschberg, 1990).

    Ids with a zero count get length 0. If only one id occurs, it gets length 1.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"the limit must be at most {MAX_CODE_LENGTH} bits and enough for {len(used_ids)} ids, not {max_length}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    packages, levels = leaves[:0], []
    for _ in range(max_length):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths. Codes are assigned in order of length, then token id.

    Each document is byte-aligned and written most significant bit first. Checkpoints record the bit offset of every
    ``block_ids``-th id within its document, so each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths, self.block_ids = lengths, block_ids
        self._longest = int(lengths.max(initial=1))
        self._in_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spans = 1 << (self._longest - lengths[self._in_order].astype(np.int64))

    def encode(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a batch of documents and return the encoded bytes, per-document byte offsets and all checkpoints."""
        ids = ids.astype(np.intp)
        bit_widths = self.lengths[ids]
        non_empty = np.flatnonzero(np.diff(doc_offsets))
        # Overflow is harmless here because only the sums modulo 8 are needed.
        bit_widths[doc_offsets[non_empty + 1] - 1] += (
            -np.add.reduceat(bit_widths, doc_offsets[non_empty], dtype=np.uint8) & 7
        )
        bit_offsets = lengths_to_offsets(bit_widths)

        # Codes never overlap, so summing those that start in one 32-bit word packs them, including bits in the next word.
        shifted_codes = self._left_aligned[ids] >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        word_indices = bit_offsets[:-1] >> 5
        last_in_word = np.append(word_indices[1:] != word_indices[:-1], True)[
            : len(ids)
        ]
        packed = np.diff(
            np.cumsum(shifted_codes)[np.flatnonzero(last_in_word)], prepend=np.uint64(0)
        )
        words = np.zeros(len(packed) + 1, np.uint32)
        words[:-1] = packed >> 32
        words[1:] |= packed.astype(np.uint32)

        block_starts, doc_indices = strided_positions(doc_offsets, self.block_ids)
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[doc_offsets] >> 3,
            bit_offsets[block_starts] - bit_offsets[doc_offsets[doc_indices]],
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        doc_offsets: np.ndarray,
    ) -> np.ndarray:
        """Decode a batch of documents to a flat array of token ids, delimited by ``doc_offsets``."""
        block_starts, doc_indices = strided_positions(doc_offsets, self.block_ids)
        blocks = self.decode_blocks(data, checkpoints + 8 * byte_offsets[doc_indices])
        return blocks[
            np.arange(self.block_ids)
            < (doc_offsets[doc_indices + 1] - block_starts)[:, None]
        ]

    def decode_blocks(self, data: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        """Decode a full block from each bit offset. Decoding is vectorised across blocks, with one table lookup per id."""
        padding = np.zeros(4 * self.block_ids + 8 - len(data) % 4, np.uint8)
        words = np.concatenate([data, padding]).view(">u4").astype(np.uint64)
        windows = words[:-1] << 32 | words[1:]
        bit_offsets, entries = bit_offsets.astype(np.int64), np.empty(
            (self.block_ids, len(bit_offsets)), np.uint32
        )
        for entry in entries:
            next_bits = (
                windows[bit_offsets >> 5]
                << (bit_offsets & 31).view(np.uint64)
                >> (64 - self._longest)
            )
            entry[:] = self._table[next_bits.view(np.int64)]
            bit_offsets += entry & ((1 << LENGTH_BITS) - 1)
        return np.ascontiguousarray(entries.T) >> LENGTH_BITS

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._spans)[:-1].view(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern of the longest code length to its leading code's id and length."""
        entries = (self._in_order << LENGTH_BITS | self.lengths[self._in_order]).astype(
            np.uint32
        )
        return np.resize(np.repeat(entries, self._spans), 1 << self._longest)
