"""Perplexity-based quality filtering: reject documents with far higher perplexity than held-out trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tillwright.llm.corpus import KEY_COLUMNS, Corpus, doc_id, valid_utf8_text
from tillwright.llm.kneser_ney import train_kneser_ney
from tillwright.llm.tables import get_shuffle_partitions, with_join_hint, store

# Quantiles come from a histogram of all held-out documents, with this many bins per factor of ten in perplexity.
STEPS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and the perplexity threshold.

    The model uses n-grams up to ``order`` and is trained on half of the trusted documents, selected by id hash and
    capped at ``max_training_documents`` (None for no limit). All other trusted documents are held out. A language's
    threshold is the ``quantile`` of its n held-out perplexities, times ``1 + (margin - 1) * quantile ** n``.
    ``quantile ** n`` is the probability that none of them exceeds the true quantile, so ``margin`` protects languages
    with too few samples to estimate the tail, and its effect decays as n grows.
    """

    order: int = 3
    max_training_documents: int | None = 5000
    quantile: float = 0.995
    margin: float = 2.0

    def __post_init__(self) -> None:
        if not 0 < self.quantile <= 1 or self.margin <= 0:
            raise ValueError(
                "the quantile must lie in (0, 1], and the margin must be positive"
            )


def classify_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score and classify each document's full text, given a table with the ``doc_id`` of the trusted documents.

    Returns one row per input row: ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``kept``.
    Texts without words have a null perplexity and are rejected. A null ``lang`` is treated as its own language. A
    language without held-out trusted text has no threshold and its documents are kept, as are documents exactly at
    their threshold. Rows with a null id are scored but never trusted, and duplicate rows get the same result.
    """
    classified = _score_and_classify(
        Corpus.of(documents, "lang"), trusted_ids, settings
    )
    return classified.select(
        "doc_id", "language.lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def drop_low_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their columns."""
    corpus = Corpus.of(documents, "lang")
    return corpus.without(
        _score_and_classify(corpus, trusted_ids, settings).filter("NOT kept")
    ).rows


def _score_and_classify(
    corpus: Corpus, trusted_ids: DataFrame, settings: QualitySettings
) -> DataFrame:
    training_ids, held_out_ids = _split_trusted(
        corpus, trusted_ids, settings.max_training_documents
    )
    training_texts = corpus.rows.select(doc_id(), valid_utf8_text()).join(
        with_join_hint(training_ids), "doc_id", "left_semi"
    )
    model = train_kneser_ney(
        training_texts.repartition(get_shuffle_partitions(training_texts.sparkSession)),
        settings.order,
    )

    log_perplexity = when(
        col("n_tokens") > 1, -col("log10_probability") / col("n_tokens")
    )
    scores = model.score(corpus.select(valid_utf8_text())).withColumn(
        "log_perplexity", log_perplexity
    )
    # Wrap the language in a struct to make the join key null-safe.
    language = struct(col("lang").cast("string").alias("lang")).alias("language")
    scored = store(corpus.select(doc_id(), language).join(scores, KEY_COLUMNS))

    thresholds = store(
        _compute_thresholds(scored.join(held_out_ids, "doc_id", "left_semi"), settings)
    )
    with_thresholds = scored.join(
        with_join_hint(thresholds), "language", "left"
    ).withColumn("perplexity", F.pow(10.0, "log_perplexity"))
    return with_thresholds.withColumn(
        "kept", coalesce(col("perplexity") <= col("threshold"), col("n_tokens") > 1)
    )


def _split_trusted(
    corpus: Corpus, trusted_ids: DataFrame, max_training_documents: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split the trusted ids present in the corpus into training and held-out sets."""
    present_ids = store(
        corpus.rows.select(doc_id())
        .distinct()
        .join(trusted_ids.select(doc_id()).distinct(), "doc_id")
    )
    sampled_ids = present_ids.filter(xxhash64("doc_id") < 0)
    training_ids = store(
        sampled_ids
        if max_training_documents is None
        else sampled_ids.orderBy(xxhash64("doc_id")).limit(max_training_documents)
    )
    return training_ids, present_ids.join(
        with_join_hint(training_ids), "doc_id", "left_anti"
    )


def _compute_thresholds(held_out: DataFrame, settings: QualitySettings) -> DataFrame:
    """Compute each language's threshold. Tasks pre-aggregate counts per bin, so common languages cause no skew."""
    bin_expr = f"ceil(log_perplexity * {STEPS_PER_DECADE})"
    quantile = expr(
        f"percentile_disc({settings.quantile}D) WITHIN GROUP (ORDER BY {bin_expr})"
    )
    unseen_tail_prob = F.pow(lit(settings.quantile), count("log_perplexity"))
    threshold = (1 + (settings.margin - 1) * unseen_tail_prob) * F.pow(
        10.0, quantile / STEPS_PER_DECADE
    )
    return held_out.groupBy("language").agg(threshold.alias("threshold"))
