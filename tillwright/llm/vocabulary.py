"""Byte-level BPE vocabularies, and a cache that encodes each distinct piece of text only once."""

import base64
import os
import sys
from collections.abc import Callable
from functools import cache, cached_property
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from tillwright.llm.batches import lengths_to_offsets, pack, unpack
from tillwright.llm.words import hash_strings

# The GPT-2 split pattern, used with the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A document's ids are packed with this dtype into one binary value, which Spark copies as opaque bytes.
TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 24 << 20
CACHE_SLOTS = 1 << 21


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file. Relative names are resolved against ``directory``, which defaults to TOKENIZER_DIR."""
    if not Path(name).is_absolute() and not (
        directory := directory or os.environ.get("TOKENIZER_DIR")
    ):
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory or "", name).read_bytes()


def narrowest_id_type(max_id: int) -> np.dtype:
    """Return the smallest dtype that fits ``max_id``, to save space and I/O when ids are stored and read back."""
    return np.min_scalar_type(max_id)


def repack_token_ids(
    token_ids: pa.Array, id_type: np.dtype, end_id: int | None
) -> pa.Array:
    """Repack token sequences as ``id_type``, appending ``end_id`` to each if given."""
    ids, offsets = unpack(token_ids, TOKEN_ID_DTYPE)
    if end_id is None:
        return pack(ids.astype(id_type), offsets)
    return pack(
        np.insert(ids.astype(id_type), offsets[1:], end_id),
        offsets + np.arange(len(offsets)),
    )


class PieceCache:
    """A fixed-size hash table that maps pieces to their packed token ids.

    There is no eviction: a slot keeps its first piece, usually the most frequent. A hit requires an exact byte match.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHE_BYTES
    ):
        self._encode_new = encode_fn
        self._capacity = capacity
        # A free slot points to entry 0, the empty piece, which has no ids.
        self._entries = np.zeros(CACHE_SLOTS, np.int32)
        self._pieces = _BinaryColumnBuffer(capacity)
        self._ids = _BinaryColumnBuffer(capacity)

    def encode(self, pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the packed token ids of each sequence of pieces."""
        dict_encoded = pc.dictionary_encode(pieces)
        ids, piece_offsets = unpack(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
            TOKEN_ID_DTYPE,
        )
        return pack(ids, piece_offsets[offsets])

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        slots = hash_strings(unique_pieces).view(np.int64) & (CACHE_SLOTS - 1)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), unique_pieces).to_numpy(
            zero_copy_only=False
        )
        ids = pc.replace_with_mask(
            self._ids.take(entries),
            is_miss,
            self._encode_new(unique_pieces.filter(is_miss)),
        )

        insert_indices = np.flatnonzero(entries == 0)
        new_pieces = unique_pieces.take(insert_indices)
        new_ids = ids.take(insert_indices)
        if (
            self._pieces.nbytes + self._ids.nbytes + new_pieces.nbytes + new_ids.nbytes
            <= self._capacity
        ):
            self._entries[slots[insert_indices]] = self._pieces.length + np.arange(
                len(insert_indices)
            )
            self._pieces.extend(new_pieces)
            self._ids.extend(new_ids)
        return ids


class _BinaryColumnBuffer:
    """An append-only binary column with a fixed byte capacity, initialised with one empty value."""

    def __init__(self, capacity: int):
        self.length = 1
        self._data = np.zeros(capacity, np.uint8)
        self._bounds = np.zeros(capacity // 4 + 2, np.int32)

    @property
    def nbytes(self) -> int:
        return int(self._bounds[self.length]) + 4 * self.length

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.length, buffers).take(indices)

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = unpack(values), self._bounds[self.length]
        self._data[end : end + len(data)] = data
        self._bounds[self.length : self.length + len(offsets)] = end + offsets
        self.length += len(values)


class Vocabulary:
    """A BPE vocabulary parsed from a rank file, where each line has a Base64-encoded token followed by its id."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 1

    def encode_pieces(self, pieces: pa.Array, prefix: str = "") -> pa.Array:
        """Return the packed token ids of each piece, applying BPE merges by rank without further splitting."""
        encode = self._merger.encode_ordinary
        ids = [
            encode(prefix + piece)
            for piece in pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        return pack(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            lengths_to_offsets([len(seq) for seq in ids]),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Concatenate the raw bytes of each sequence's tokens. A single token need not be valid UTF-8."""
        ids, offsets = unpack(token_ids, TOKEN_ID_DTYPE)
        data, token_offsets = unpack(self._tokens.take(ids))
        return pack(data, token_offsets[offsets])

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [id_to_token.get(rank, b"") for rank in range(self.size)], pa.binary()
        )


@cache
def compile_split_pattern(pattern: str) -> "regex.Pattern":
    """Compile a split pattern so that it matches exactly as it does in tiktoken.

    The regex package may support a newer Unicode version, so newly added characters are excluded from each property.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    for category in set(regex.findall(r"\\p\{\w+\}", pattern)):
        probe = tiktoken.Encoding(
            "probe", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        added = set(regex.findall(category, characters)) - set(
            bytes(probe.encode_ordinary(characters)).decode()
        )
        if added:
            # The bounding range is checked first, so ordinary text skips the long list of ranges.
            pattern = pattern.replace(
                category,
                f"[{category}--[[{min(added)}-{max(added)}]&&[{_to_character_ranges(added)}]]]",
            )
    return regex.compile(pattern, regex.VERSION1)


def _to_character_ranges(characters: set[str]) -> str:
    """Format a set of letters or digits as regex character class ranges."""
    runs = groupby(enumerate(sorted(characters)), lambda item: ord(item[1]) - item[0])
    return "".join(
        f"{run[0][1]}-{run[-1][1]}" for run in (list(run) for _, run in runs)
    )
