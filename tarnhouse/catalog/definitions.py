"""Table definitions, persisted in the warehouse independently of the catalog.

Spark's default catalog is lost when the process exits. One small JSON file per table, in the
namespace's `_definitions` directory, lets a later process re-register the table by name alone.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from tarnhouse import storage

_FOLDER = "_definitions"


@dataclass(frozen=True)
class TableDefinition:
    """Persisted metadata for a table.

    `columns` is a DDL string in declared order. `location` is None for the default table directory.
    `change` describes a staged change that is committed but not yet fully published.
    """

    columns: str
    partition_by: list[str]
    provider: str
    location: str | None
    managed: bool
    properties: dict[str, str]
    dropped: bool = False
    change: dict | None = None


def load(
    spark: SparkSession, namespace_location: str, name: str
) -> TableDefinition | None:
    """Return the latest saved definition of a table, or None if there is none."""
    content = storage.read_text(spark, _definition_path(namespace_location, name))
    return None if content is None else TableDefinition(**json.loads(content))


def save(
    spark: SparkSession, namespace_location: str, name: str, definition: TableDefinition
) -> None:
    """Save a definition atomically, so readers see either the previous version or the new one."""
    storage.replace_text(
        spark,
        _definition_path(namespace_location, name),
        json.dumps(asdict(definition)),
    )


def list_defined_tables(spark: SparkSession, namespace_location: str) -> list[str]:
    """List the tables in a namespace that have a saved definition, including dropped tables."""
    files = storage.glob_uris(
        spark, storage.child_uri(namespace_location, _FOLDER), "*.json"
    )
    return sorted(uri.rpartition("/")[2].removesuffix(".json") for uri in files)


def _definition_path(namespace_location: str, name: str) -> str:
    return storage.child_uri(namespace_location, _FOLDER, f"{name}.json")
