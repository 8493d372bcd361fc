"""Identifier validation and quoting for SQL statements and storage paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CATALOG_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def normalize_catalog_name(name: str) -> str:
    """Validate a namespace or table name and lowercase it to match the catalog.

    These names are also directory names, so only letters, digits and underscores are allowed.
    """
    if not _CATALOG_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name.lower()


def quoted(identifier: str) -> str:
    """Escape and backtick-quote an identifier for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains a dot."""
    return F.col(quoted(name))
