"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tillwright.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key variant row key count size shard slot kept keep_id document position target weight hash node "
    "n_tokens token_ids score perplexity component_id bucket rank copies"
).split()

SYLLABLES = "ka lo mi ren tus ba de fo gil har".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words with few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if lower else encoded).decode()
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus an unorderable map column."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
        | {"tags": create_map(lit("a"), lit(1))}
    )


EDGE_CASE_ROWS = [
    (1, random_text(1, 60), "en", "web"),
    (1, random_text(1, 60), "en", "web"),
    (2, random_text(1, 60).replace(" ", " \t\n", 3), "en", "books"),
    (3, random_text(3, 40), "de", "web"),
    (3, random_text(4, 45), "de", None),
    (None, random_text(3, 40), None, "web"),
    (None, random_text(5, 30), "en", "Web"),
    (None, random_text(5, 30), "en", "Web"),
    (None, None, None, None),
    (4, None, "en", "web"),
    (5, "", "en", ""),
    (6, " \n\t ", None, "books"),
    (7, "one", "fr", "\U0001f4da"),
    (8, "ONE", "fr", "Ａ"),
    (
        -9,
        "Größe naïve 日本語 \U0001f642\x00 it's\r\n\r\n'll <|endoftext|> 12.5",
        "fr",
        "web",
    ),
    (2**63 - 1, random_text(6, 12_000), "en", "books"),
    (10, "x" * 70_000, "en", "web"),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every column, empty and long texts, duplicate rows and ids, and name collisions."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


# Texts that exercise every special case in the GPT-2 split pattern.
TRICKY_TEXTS = strategies.lists(
    strategies.sampled_from(
        [*" \n\t\r\x0b\x1c\x85\xa0 　'lsrevZ19.,é日՘\U0001f642", "'ll", "   ", "word"]
    ),
    max_size=40,
).map("".join)
