"""Train a causal self-attention language model on a corpus and score documents with it.

Training runs one epoch over all training documents in a few rounds of local SGD (McMahan et al., 2017): each task
updates a copy of the weights on its own partition, and Spark averages the copies. A task's result depends only on
its input rows, so it is safe to retry.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from tillwright.llm.attention import (
    Adam,
    Architecture,
    ForwardPass,
    WindowBatch,
    window_batches,
)
from tillwright.llm.batches import (
    map_batches,
    cache_per_worker,
    replace_columns,
    slices,
    unpack,
)
from tillwright.llm.corpus import KEY_COLUMNS, Corpus, doc_id, valid_utf8_text
from tillwright.llm.output_classes import OutputClasses, symbols_by_frequency
from tillwright.llm.tables import store
from tillwright.llm.tallies import count_token_ids, sum_partition_vectors
from tillwright.llm.unigram import compute_unigram_scores
from tillwright.llm.vocabulary import (
    PieceCache,
    Vocabulary,
    narrowest_id_type,
    repack_token_ids,
)
from tillwright.llm.words import Words

WINDOWS_PER_BATCH = 384

# Each round's share of the documents (hash buckets out of 32) and its learning rate. Early rounds are short so that
# the local weights are averaged before they diverge.
TRAINING_SCHEDULE = ((1, 0.02), (3, 0.015), (8, 0.01), (20, 0.005))


@dataclass(frozen=True)
class AttentionModel:
    """A trained model. ``end_id`` is the end-of-document token and the context for each document's first token.

    It is also the largest id, so ``token_ids`` are packed in the smallest integer type that can hold it.
    """

    shape: Architecture
    end_id: int
    output: Broadcast[OutputClasses]
    weights: np.ndarray

    def score(self, encoded: DataFrame) -> DataFrame:
        """Replace the packed ``token_ids`` with ``score``, their log10 probability."""

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "token_ids"):
                scores = self.log10_probabilities(
                    *unpack(batch["token_ids"], narrowest_id_type(self.end_id))
                )
                yield replace_columns(batch, "token_ids", score=pa.array(scores))

        inputs = encoded.drop("score")
        return map_batches(
            inputs,
            score_batches,
            inputs.drop("token_ids").withColumn("score", lit(0.0)).schema,
        )

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document in a batch."""
        output = self.output.value
        n_docs = len(offsets) - 1
        totals = np.diff(
            np.cumulative_sum(
                output.id_given_symbol[ids], dtype=float, include_initial=True
            )[offsets]
        )
        for windows, prev_symbols, forward in self._passes(self.weights, ids, offsets):
            targets = windows.targets.ravel()
            log_probs = np.log(forward.probabilities(output.class_of[targets]))
            log_probs += output.symbol_given_class.take(
                prev_symbols * self.shape.symbols + targets
            )
            window_totals = np.einsum(
                "wt,wt->w", log_probs.reshape(windows.scored.shape), windows.scored
            )
            totals += np.bincount(windows.owners, window_totals, n_docs)
        return totals / math.log(10)

    def improve(
        self, batches: Iterable[pa.RecordBatch], rate: float, seed: int
    ) -> np.ndarray:
        """Train on one partition. Return its token count, followed by the updated weights scaled by that count."""
        optimizer = Adam(self.weights, rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for batch in slices(batches, "token_ids"):
            ids, offsets = unpack(batch["token_ids"], narrowest_id_type(self.end_id))
            n_tokens += len(ids)
            for windows, _, forward in self._passes(
                optimizer.weights, ids, offsets, rng
            ):
                loss_weights = windows.scored.ravel() / np.float32(
                    WINDOWS_PER_BATCH * self.shape.stride
                )
                optimizer.step(
                    forward.gradient(
                        self.output.value.class_of[windows.targets.ravel()],
                        loss_weights,
                    )
                )
        return np.append(1.0, optimizer.weights) * n_tokens

    def _passes(
        self,
        weights: np.ndarray,
        ids: np.ndarray,
        offsets: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> Iterator[tuple[WindowBatch, np.ndarray, ForwardPass]]:
        """Yield each batch of windows, the symbol preceding each of its targets, and its forward pass."""
        output = self.output.value
        end_symbol = output.symbol_of[self.end_id]
        for windows in window_batches(
            output.symbol_of[ids],
            offsets,
            end_symbol,
            self.shape,
            WINDOWS_PER_BATCH,
            rng,
        ):
            prev_symbols = windows.inputs[:, -self.shape.stride :].ravel()
            base_logits = output.class_logits.take(prev_symbols, axis=0)
            yield windows, prev_symbols, ForwardPass(
                self.shape, weights, windows.inputs, base_logits
            )


def score_documents(
    documents: DataFrame,
    rank_file: bytes,
    held_out: Column,
    architecture: Architecture = Architecture(),
    seed: int = 0,
) -> DataFrame:
    """Train on the documents for which ``held_out`` is not true, then score the full text of every document.

    Each text is tokenized as its ASCII-lowercased words plus an end token; a null or blank text has only the end token.
    Returns one row per input row: ``doc_id``, ``held_out``, the columns of ``compute_unigram_scores`` as a baseline,
    and ``score``, the model's log10 probability. Duplicate rows count once per occurrence, and rows with a null id are
    treated like any others. With no training documents, all subwords are equally likely.
    """
    texts = Corpus.of(documents).select(
        doc_id(), coalesce(held_out, lit(False)).alias("held_out"), valid_utf8_text()
    )
    end_id = Vocabulary(rank_file).size
    encoded = store(encode_subwords(texts, rank_file, end_id))
    model = train_attention_model(
        encoded.filter("NOT held_out"), end_id, architecture, seed
    )
    baseline = compute_unigram_scores(texts.filter("NOT held_out"), texts)
    return (
        model.score(encoded)
        .join(baseline, KEY_COLUMNS)
        .select("doc_id", "held_out", *baseline.drop(*KEY_COLUMNS).columns, "score")
    )


def encode_subwords(texts: DataFrame, rank_file: bytes, end_id: int) -> DataFrame:
    """Replace ``text`` with the packed ``token_ids`` of its lowercased, space-prefixed words, plus the end token."""

    def build_cache(ranks: bytes) -> PieceCache:
        return PieceCache(partial(Vocabulary(ranks).encode_pieces, prefix=" "))

    get_cache = cache_per_worker(texts.sparkSession, build_cache, rank_file)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words.of(batch["text"], lower=True)
            ids = get_cache().encode(words.spellings(), words.bounds)
            yield replace_columns(
                batch,
                "text",
                token_ids=repack_token_ids(ids, narrowest_id_type(end_id), end_id),
            )

    return map_batches(
        texts,
        encode_batches,
        texts.drop("text").withColumn("token_ids", lit(b"")).schema,
    )


def train_attention_model(
    encoded: DataFrame, end_id: int, architecture: Architecture, seed: int = 0
) -> AttentionModel:
    """Fit the output layer's tables from token counts, then train for one epoch. ``end_id`` is the largest id."""
    documents = encoded.select("token_ids")
    id_counts = count_token_ids(documents, end_id + 1, narrowest_id_type(end_id))
    id_to_symbol = symbols_by_frequency(id_counts, architecture.symbols)
    bigram_counts = _count_bigrams(documents, id_to_symbol, architecture.symbols)
    output = OutputClasses.fit(
        id_to_symbol, id_counts, bigram_counts, architecture.classes
    )
    broadcast_output = encoded.sparkSession.sparkContext.broadcast(output)
    model = AttentionModel(
        architecture, end_id, broadcast_output, architecture.initial_weights(seed)
    )

    bucket = pmod(
        xxhash64(lit(seed), "token_ids"),
        lit(sum(n_buckets for n_buckets, _ in TRAINING_SCHEDULE)),
    )
    first_bucket = 0
    for n_buckets, rate in TRAINING_SCHEDULE:
        round_docs = documents.filter(
            bucket.between(first_bucket, first_bucket + n_buckets - 1)
        )
        sums = sum_partition_vectors(
            round_docs,
            partial(model.improve, rate=rate, seed=seed),
            1 + len(model.weights),
        )
        if sums[0]:
            model = AttentionModel(
                architecture,
                end_id,
                model.output,
                (sums[1:] / sums[0]).astype(np.float32),
            )
        first_bucket += n_buckets
    return model


def _count_bigrams(
    documents: DataFrame, id_to_symbol: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return the matrix of bigram counts, indexed by previous symbol and next symbol."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(n_symbols * n_symbols, np.int64)
        for batch in slices(batches, "token_ids"):
            # Every document ends with the end token, so np.roll puts one before each document's first token.
            symbols = id_to_symbol[
                unpack(batch["token_ids"], narrowest_id_type(len(id_to_symbol) - 1))[0]
            ].astype(np.intp)
            np.add.at(counts, np.roll(symbols, 1) * n_symbols + symbols, 1)
        return counts

    return sum_partition_vectors(
        documents, count_partition, n_symbols * n_symbols
    ).reshape(n_symbols, n_symbols)
