"""Byte-level BPE encoding and decoding, with overlapping chunks for long texts.

Long texts are split into overlapping chunks that are pre-tokenised in separate tasks. A chunk may start mid-word, so
its first piece boundaries can be wrong. However, the split pattern has no lookbehind: once a chunk shares one correct
boundary with the previous chunk, all later boundaries are correct too. The chunks are stitched at that boundary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillwright.llm.batches import (
    lengths_to_offsets,
    map_batches,
    cache_per_worker,
    replace_columns,
    slices,
)
from tillwright.llm.corpus import doc_id, valid_utf8_text
from tillwright.llm.vocabulary import (
    SPLIT_PATTERN,
    PieceCache,
    Vocabulary,
    compile_split_pattern,
)

# Truncating a text can shift the piece boundaries in its last few characters, e.g. when 'll is cut to 'l.
LOOKAHEAD = 3


@dataclass(frozen=True)
class Chunker:
    """Splits and reassembles texts. Chunk i starts at character i * ``size`` and overlaps the next by ``overlap``."""

    pattern: "regex.Pattern"
    size: int
    overlap: int

    def cut(self, text: str) -> list[str]:
        """Split a text into overlapping chunks."""
        starts = range(0, max(len(text) - self.overlap, 1), self.size)
        return [text[start : start + self.size + self.overlap] for start in starts]

    def piece_lengths(self, text: str) -> np.ndarray:
        """Pre-tokenise a text without any surrounding context and return the length of each piece."""
        return np.fromiter(map(len, self.pattern.findall(text)), np.int32)

    def stitch(self, chunks: Sequence[tuple[str, np.ndarray]]) -> Iterator[list[str]]:
        """Yield the full text's pieces in consecutive runs, given each chunk's text and piece lengths.

        If a piece spans the whole overlap, the two chunks share no boundary and are merged and pre-tokenised again.
        """
        text = chunks[0][0]
        text_start = 0
        offsets = lengths_to_offsets(chunks[0][1])
        for chunk_idx, (chunk, lengths) in enumerate(chunks[1:], 1):
            shift = chunk_idx * self.size - text_start
            chunk_offsets = lengths_to_offsets(lengths)
            stable = offsets[offsets <= max(len(text) - LOOKAHEAD, 0)]
            shared = np.intersect1d(
                stable[stable >= shift] - shift,
                chunk_offsets[chunk_offsets <= self.overlap],
            )
            if len(shared):
                yield _split_at_offsets(text, stable[stable <= shift + shared[0]])
                text = chunk
                text_start = text_start + shift
                offsets = chunk_offsets[chunk_offsets >= shared[0]]
            else:
                yield _split_at_offsets(text, stable)
                text = text[stable[-1] :] + chunk[len(text) - shift :]
                text_start = text_start + stable[-1]
                piece_continues = len(lengths) == 1 and chunk_idx < len(chunks) - 1
                offsets = lengths_to_offsets(
                    [] if piece_continues else self.piece_lengths(text)
                )
        yield _split_at_offsets(text, offsets)


class _Encoder:
    """Per-worker encoder that holds the vocabulary and a cache of encoded pieces."""

    def __init__(self, rank_file: bytes, decode: bool):
        self._vocabulary = Vocabulary(rank_file)
        self._decode = decode
        self._cache = PieceCache(self._vocabulary.encode_pieces)

    def columns(self, texts: Iterable[Iterable[list[str]]]) -> dict[str, pa.Array]:
        """Encode texts, each given as runs of pieces, and return the output columns."""
        runs = [[pa.array(run, pa.binary()) for run in text] for text in texts]
        ids = self._cache.encode(
            pa.concat_arrays(chain(*runs)),
            lengths_to_offsets([sum(map(len, text)) for text in runs]),
        )
        return {"token_ids": ids} | (
            {"decoded": self._vocabulary.decode(ids)} if self._decode else {}
        )


def encode_documents(
    documents: DataFrame,
    rank_file: bytes,
    chunk_size: int = 32_768,
    overlap: int = 256,
    decode: bool = False,
) -> DataFrame:
    """Encode documents using a rank file, matching tiktoken with the GPT-2 pattern and no special tokens.

    Returns one row per input row, including rows with null or duplicate ids: ``doc_id`` and ``token_ids``, packed as
    little-endian unsigned 32-bit integers. Null text produces no tokens. The token ids do not depend on the chunk size
    or overlap. Texts that fit in one chunk are encoded without a shuffle. ``decode`` adds the ``decoded`` column of
    ``decode_documents`` in the same pass, which avoids a second Python worker per task.
    """
    if not 0 <= overlap <= chunk_size or chunk_size < 1:
        raise ValueError(
            "a chunk needs at least one character, and at least as many as the overlap"
        )
    chunker = Chunker(compile_split_pattern(SPLIT_PATTERN), chunk_size, overlap)
    get_encoder = cache_per_worker(documents.sparkSession, _Encoder, rank_file, decode)
    output_fields = "token_ids binary, decoded binary" if decode else "token_ids binary"

    def encode_short_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = (
                [chunker.pattern.findall(text)] for text in batch["text"].to_pylist()
            )
            yield replace_columns(batch, "text", **get_encoder().columns(texts))

    def encode_long_texts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunks"):
            texts = map(chunker.stitch, _iter_row_chunks(batch, chunk_size + overlap))
            yield replace_columns(
                batch.drop_columns("lengths"), "chunks", **get_encoder().columns(texts)
            )

    texts = documents.select(doc_id(), valid_utf8_text())
    is_long = octet_length("text") > chunk_size
    short_df = map_batches(
        texts.filter(~is_long), encode_short_texts, f"doc_id long, {output_fields}"
    )
    pretokenised_df = _pretokenise_chunks(texts.filter(is_long), chunker)
    long_df = map_batches(
        pretokenised_df, encode_long_texts, f"doc_id long, copies long, {output_fields}"
    )
    return short_df.union(
        long_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop("copies")
    )


def decode_documents(encoded_df: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode each row's ``token_ids`` to raw bytes in the ``decoded`` column. Null ids decode to empty bytes."""
    get_vocabulary = cache_per_worker(encoded_df.sparkSession, Vocabulary, rank_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "token_ids"):
            yield batch.append_column(
                "decoded", get_vocabulary().decode(batch["token_ids"])
            )

    df = encoded_df.drop("decoded")
    return map_batches(
        df, decode_batches, df.withColumn("decoded", col("token_ids")).schema
    )


def _pretokenise_chunks(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Distribute chunks across tasks, pre-tokenise them, and regroup them by text in chunk order.

    Duplicate rows are processed once and counted in ``copies``, so no group is larger than one text.
    """

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield replace_columns(
                batch,
                "text",
                chunks=pa.array(map(chunker.cut, batch["text"].to_pylist())),
            )

    def pretokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "chunk"):
            lengths = [
                chunker.piece_lengths(chunk).tobytes()
                for chunk in batch["chunk"].to_pylist()
            ]
            yield batch.append_column("lengths", pa.array(lengths, pa.binary()))

    key_fields = "doc_id long, text_hash long"
    chunks = (
        texts.withColumn("text_hash", xxhash64("text"))
        .transform(
            map_batches, split_into_chunks, f"{key_fields}, chunks array<string>"
        )
        .select("doc_id", "text_hash", posexplode("chunks").alias("number", "chunk"))
        .groupBy("doc_id", "text_hash", "number", "chunk")
        .agg(count("*").alias("copies"))
        .transform(
            map_batches,
            pretokenise,
            f"{key_fields}, number int, chunk string, copies long, lengths binary",
        )
    )
    sorted_chunks = sort_array(
        collect_list(struct("number", "chunk", "lengths"))
    ).alias("parts")
    grouped_df = chunks.groupBy("doc_id", "text_hash", "copies").agg(sorted_chunks)
    return grouped_df.select(
        "doc_id",
        "copies",
        array_join("parts.chunk", "").alias("chunks"),
        "parts.lengths",
    )


def _iter_row_chunks(
    batch: pa.RecordBatch, chunk_len: int
) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Yield each row's chunks paired with their piece lengths.

    The chunks arrive concatenated, and all but the last are ``chunk_len`` characters long.
    """
    for chunks, lengths in zip(
        batch["chunks"].to_pylist(), batch["lengths"].to_pylist(), strict=True
    ):
        texts = (
            chunks[start : start + chunk_len]
            for start in range(0, len(chunks), chunk_len)
        )
        yield [
            (text, np.frombuffer(packed, np.int32))
            for text, packed in zip(texts, lengths, strict=True)
        ]


def _split_at_offsets(text: str, offsets: np.ndarray) -> list[str]:
    return [text[start:end] for start, end in pairwise(offsets.tolist())]
