"""Small test corpora. All text in these tests is synthetic, including the PII and junk content."""

import random
import re
from collections.abc import Sequence

from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

FINNISH_LIKE_SYLLABLES = ("ka", "lo", "mi", "su", "ta", "ne", "ri", "vu", "ää", "kko")
CZECH_LIKE_SYLLABLES = ("prz", "sk", "vy", "dh", "zb", "cz", "št", "gr", "by", "wj")

PROPERTY_TEST_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def generate_text(
    seed: int, num_words: int = 100, syllables: Sequence[str] = FINNISH_LIKE_SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


# Too long to fit in a single text slice or shard.
LONG_TEXT = generate_text(99, 320_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 + 3!",
    "a\x00b\xa0c d 🚚 中文",
    LONG_TEXT,
)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, leaving the other columns null."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return create_df(
        spark, schema, [(*row, None, None, None) for row in rows]
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal ones, plus `extra_columns`."""
    internal_columns = (
        "row",
        "count",
        "block",
        "suspect",
        "text_hash",
        "kept",
        "ids",
        "length",
        "a.b",
    )
    return df.withColumns(
        dict.fromkeys((*internal_columns, *extra_columns), lit("extra"))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
