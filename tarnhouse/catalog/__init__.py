"""Namespaces and tables in Spark's catalog, and safe ways to change them."""

from tarnhouse.catalog.namespace import Namespace
from tarnhouse.catalog.table import Table, TableInfo

__all__ = ["Namespace", "Table", "TableInfo"]
