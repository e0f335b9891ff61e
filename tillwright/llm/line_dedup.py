"""Deduplicate runs of lines using content-defined chunking (Muthitacharoen et al., 2001).

Chunk boundaries are determined by a rolling hash of the last few lines. Edits elsewhere in a document therefore do not
shift them, and a run shared by many documents is chunked the same way regardless of its position.

Chunking alone misses some duplicates: some chunks are too short to remove, and those at a run's edges include lines
unique to the document. A minimum-length span is therefore also matched starting at every line. These sliding windows
overlap and fully cover any longer duplicate run.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwright.llm.corpus import (
    WHITESPACE_CHARS,
    KEY_COLUMNS,
    Corpus,
    doc_id,
    text_or_empty,
)
from tillwright.llm.tables import store
from tillwright.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunking lines and deciding which chunks are eligible for removal.

    Boundaries depend on the last ``window`` lines and occur every ``average_lines`` lines on average. A duplicate run
    is removed if it has at least ``min_lines`` non-blank lines, regardless of chunk boundaries, so common headings and
    greetings are kept. A single-line paragraph would never reach that minimum, so lines with more than
    ``passage_words`` words also count as chunks. Set it to None to disable this.
    """

    window: int = 2
    average_lines: int = 3
    min_lines: int = 2
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if min(self.window, self.average_lines, self.min_lines) < 1:
            raise ValueError("window, average_lines and min_lines must be positive")


def remove_duplicate_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate runs of lines within and across documents, keeping the first occurrence by id and line number.

    Blank lines inside a run are removed with it. Surrounding blank lines are removed only as part of a duplicate chunk
    or a fully duplicated text. Only whole lines are compared, so shared substrings of any length are not detected.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines`` (before removal), and
    ``removed_lines`` (zero-based line numbers). Lines are split on line feeds and compared exactly. A null text has no
    lines and is returned as an empty string. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result.
    """
    corpus = Corpus.of(documents)
    chunks = store(line_chunks(corpus.select(text_or_empty()), config))
    duplicate_hashes = store(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    candidates = store(
        chunks.join(duplicate_hashes, "hash", "left_semi")
        .select(*KEY_COLUMNS, "first", "lines")
        .distinct()
    )
    duplicates = store(
        candidates.join(
            _find_first_occurrences(corpus, candidates), candidates.columns, "left_anti"
        )
    )

    line_ranges = transform(
        "spans", lambda span: sequence(span["first"], span["first"] + span["lines"] - 1)
    )
    removed_lines = coalesce(
        sort_array(array_distinct(flatten(line_ranges))), array().cast("array<int>")
    )
    with_spans = corpus.select(doc_id(), text_or_empty()).join(
        _spans_by_document(duplicates), KEY_COLUMNS, "left"
    )
    with_lines = with_spans.select(
        "doc_id",
        "text",
        _split_lines().alias("all_lines"),
        removed_lines.alias("removed_lines"),
    )
    remaining_lines = array_except(_line_numbers("all_lines"), "removed_lines")
    deduplicated_text = array_join(
        transform(remaining_lines, lambda line_idx: col("all_lines")[line_idx]), "\n"
    )
    return with_lines.select(
        "doc_id",
        when(size("removed_lines") > 0, deduplicated_text)
        .otherwise(col("text"))
        .alias("text"),
        when(col("text") != "", size("all_lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        "removed_lines",
    )


def line_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the removable spans for each document key, with their ``first`` line, number of ``lines`` and ``hash``."""
    passages = array().cast("array<int>")
    if config.passage_words is not None:
        passage_regex = rf"^[{WHITESPACE_CHARS}]*+(?:[^{WHITESPACE_CHARS}]++[{WHITESPACE_CHARS}]++){{{config.passage_words}}}[^{WHITESPACE_CHARS}]"
        passages = array_compact(
            transform(
                "all_lines", lambda line, idx: when(line.rlike(passage_regex), idx)
            )
        )
    hashed = texts.select(*KEY_COLUMNS, _split_lines().alias("all_lines")).select(
        *KEY_COLUMNS,
        transform("all_lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("all_lines", lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")).alias(
            "filled"
        ),
        passages.alias("passages"),
    )

    def is_chunk_start(line_idx: Column) -> Column:
        return (line_idx == 0) | (
            pmod(_rolling_hash(line_idx - 1, config.window), lit(config.average_lines))
            == 0
        )

    def build_chunk_span(first_line: Column, idx: Column) -> Column:
        return _span(
            first_line, coalesce(get("starts", idx + 1), size("hashes")) - first_line
        )

    def build_min_span(last_line: Column, idx: Column) -> Column:
        first_line = col("filled_lines")[idx]
        return _span(first_line, last_line - first_line + 1)

    def has_blank_edge(span: Column) -> Column:
        return ~(
            col("filled")[span["first"]]
            & col("filled")[span["first"] + span["lines"] - 1]
        )

    # A span emitted twice would match its own hash and trigger an unnecessary content comparison.
    def exceeds_min_span(span: Column) -> Column:
        n_non_blank = size(array_remove(_slice_span("filled", span), False))
        return (n_non_blank > config.min_lines) | (
            (n_non_blank == config.min_lines) & has_blank_edge(span)
        )

    with_boundaries = hashed.select(
        "*",
        F.filter(_line_numbers("hashes"), is_chunk_start).alias("starts"),
        F.filter(
            _line_numbers("filled"), lambda line_idx: col("filled")[line_idx]
        ).alias("filled_lines"),
    )
    document_span = array(_span(lit(0), size("hashes")))
    padded_document_span = F.filter(
        document_span, lambda span: has_blank_edge(span) & (size("starts") > 1)
    )
    spans = concat(
        F.filter(
            concat(transform("starts", build_chunk_span), padded_document_span),
            exceeds_min_span,
        ),
        transform(
            F.slice("filled_lines", config.min_lines, size("filled_lines")),
            build_min_span,
        ),
        transform("passages", lambda line_idx: _span(line_idx, lit(1))),
    )
    exploded = with_boundaries.select(
        *KEY_COLUMNS, explode(transform(spans, _with_hash)).alias("span")
    )
    return exploded.select(*KEY_COLUMNS, "span.*")


def _find_first_occurrences(corpus: Corpus, candidates: DataFrame) -> DataFrame:
    """Fetch the content of chunks with duplicate hashes and return the first occurrence of each distinct value.

    With partial aggregation, each task emits one row per distinct value, however often it occurs.
    """
    with_spans = corpus.select(text_or_empty()).join(
        _spans_by_document(candidates), KEY_COLUMNS
    )
    # The one-element array binds the lines to a lambda variable, so the text is split once instead of once per span.
    contents = transform(
        array(_split_lines()),
        lambda lines: transform("spans", lambda span: _with_bytes(span, lines)),
    )
    occurrences = with_spans.select(*KEY_COLUMNS, inline(contents[0]))
    return (
        occurrences.groupBy("bytes")
        .agg(F.min(struct(*candidates.columns)).alias("place"))
        .select("place.*")
    )


def _spans_by_document(spans: DataFrame) -> DataFrame:
    """Aggregate a materialized table of spans into one array per document, for joining to the texts."""
    grouped = spans.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("first", "lines")).alias("spans")
    )
    return broadcast_if_small(grouped, spans.count() * len(spans.columns))


def _rolling_hash(last_line: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the ``window`` line hashes ending at ``last_line``."""
    terms = []
    for lag in range(window):
        line_hash = coalesce(get("hashes", last_line - lag), lit(0).cast("long"))
        terms.append(
            shiftleft(line_hash, lag).bitwiseOR(shiftrightunsigned(line_hash, 64 - lag))
        )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), terms)


def _split_lines() -> Column:
    return split("text", "\n")


def _line_numbers(array_col: str) -> Column:
    return sequence(lit(0), size(array_col) - 1)


def _span(first_line: Column, n_lines: Column) -> Column:
    return struct(first_line.alias("first"), n_lines.alias("lines"))


def _slice_span(array_col: Column | str, span: Column) -> Column:
    return F.slice(array_col, span["first"] + 1, span["lines"])


def _with_hash(span: Column) -> Column:
    return span.withField("hash", xxhash64(_slice_span("hashes", span)))


def _with_bytes(span: Column, lines: Column) -> Column:
    return span.withField("bytes", array_join(_slice_span(lines, span), "\n"))
