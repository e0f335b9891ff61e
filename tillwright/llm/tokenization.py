"""Tokenize documents with the Hugging Face tokenizers library."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillwright.llm.batches import (
    lengths_to_offsets,
    map_batches,
    pack,
    cache_per_worker,
    replace_columns,
    slices,
    unpack,
)
from tillwright.llm.corpus import doc_id, valid_utf8_text
from tillwright.llm.vocabulary import TOKEN_ID_DTYPE, PieceCache, repack_token_ids

# Uncached pieces are concatenated in groups of this size, which reduces the library's encoding time by a third.
PIECES_PER_STRING = 64
STRINGS_PER_CALL = 256


class TextEncoder:
    """Tokenizer wrapper that caches per-word encodings for plain byte-level BPE and otherwise encodes full texts."""

    def __init__(self, tokenizer_file: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._cache = (
            PieceCache(self._encode_pieces)
            if _is_plain_byte_level(json.loads(tokenizer_file))
            else None
        )
        tokens = map(
            self._tokenizer.id_to_token,
            range(max(self._tokenizer.get_vocab().values()) + 1),
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._cache is None:
            return pack(*self._encode_strings(texts))
        data, offsets = unpack(texts)
        is_split = _find_safe_split_points(data, offsets)
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        return self._cache.encode(
            pack(data, split_points), np.searchsorted(split_points, offsets)
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode adjacent independent pieces as one string, then map the ids back to each piece by byte offset."""
        data, offsets = unpack(pieces)
        is_boundary = ~_find_safe_split_points(data, offsets)[offsets]
        is_boundary[::PIECES_PER_STRING] = True
        ids, _ = self._encode_strings(pack(data, offsets[is_boundary]))
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_strings(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings, ids = column.cast(pa.string()).to_pylist(), []
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        ), lengths_to_offsets([len(seq) for seq in ids])


def tokenize_documents(
    documents: DataFrame,
    tokenizer_file: bytes,
    end_id: int | None = None,
    id_type: np.dtype = TOKEN_ID_DTYPE,
) -> DataFrame:
    """Return ``doc_id`` and the untruncated ``token_ids`` for each input row, appending ``end_id`` if given.

    No special tokens are added, and special token strings in the input are encoded as ordinary text. Null text is
    treated as empty. The ids are packed as ``id_type``, which must be wide enough for all of them.
    """
    if (
        max(get_vocabulary_size(tokenizer_file) - 1, end_id or 0)
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"the ids do not fit in {id_type}")
    get_encoder = cache_per_worker(documents.sparkSession, TextEncoder, tokenizer_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield replace_columns(
                batch,
                "text",
                token_ids=repack_token_ids(
                    get_encoder().encode(batch["text"]), id_type, end_id
                ),
            )

    return map_batches(
        documents.select(doc_id(), valid_utf8_text()),
        encode,
        "doc_id long, token_ids binary",
    )


def get_vocabulary_size(tokenizer_file: bytes) -> int:
    """Return the largest token id plus one."""
    return max(Tokenizer.from_buffer(tokenizer_file).get_vocab().values()) + 1


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the GPT-2 split pattern is the only preprocessing applied before the BPE merges."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions in concatenated strings where the GPT-2 pattern is guaranteed to split.

    It splits between an ASCII letter and an ASCII non-letter, and before ASCII whitespace followed by non-whitespace
    in the same string. Control characters and those with lead byte C2 or E1 to E3 count as possible whitespace.
    """
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_space = (data == 32) | (data - np.uint8(9) <= 4)
    is_non_space = (data > 32) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_non_space[offsets[offsets < len(data)]] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_split[:-2] |= is_space[:-1] & is_non_space[1:]
    return is_split
