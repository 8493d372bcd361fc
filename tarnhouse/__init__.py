"""Load, evolve, validate and maintain lakehouse tables with PySpark."""

from tarnhouse.catalog import Namespace, Table
from tarnhouse.errors import CheckFailed, SchemaMismatch, TarnhouseError, UnsafeWrite
from tarnhouse.session import build_session

__all__ = [
    "CheckFailed",
    "Namespace",
    "SchemaMismatch",
    "Table",
    "TarnhouseError",
    "UnsafeWrite",
    "build_session",
]
