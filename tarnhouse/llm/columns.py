"""Column expressions and naming helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.names import named


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(named(column)), F.lit(""))


def row_key() -> Column:
    """Build a document key that handles duplicate and null ids. Sorts by `doc_id`, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def private_name(purpose: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**12}"
