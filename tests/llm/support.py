"""Synthetic texts and helpers for the corpus operator tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "one",
    "a\x00b",
    "İß ΟΔΟΣ é ǅ 中文 📦 x\x1cy",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "words",
    "hashes",
    "start",
    "key",
    "group",
    "set_id",
    "hash",
    "slot",
    "host",
]
CONFLICTING_COLUMN_NAMES += ["a.b"]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka mi to ru ne sa po li"
) -> str:
    """Generate `n_words` random words, each made of one to four of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_changes: int) -> str:
    """Return `text` with `n_changes` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names may collide with internal ones, each holding its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]}
    )


def collect_column_by_key(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    """Collect `column` into a dict keyed by the `key` column."""
    return dict(df.select(key, column).collect())
