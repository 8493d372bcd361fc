"""A namespace of tables under a warehouse root."""

import uuid
from contextlib import ExitStack, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse import storage
from tarnhouse.catalog import definitions, statements
from tarnhouse.catalog.table import Table, list_table_names
from tarnhouse.errors import UnsafeWrite
from tarnhouse.functions.names import normalize_catalog_name, named, quoted
from tarnhouse.schemas import create_dataframe

DEFAULT_NAMESPACE = "bronze"

_INVENTORY_SCHEMA = (
    "table_name STRING, column_name STRING, ordinal INT, data_type STRING, "
    "is_partition BOOLEAN, folder STRING, row_count BIGINT, filled_rows BIGINT"
)


@dataclass(frozen=True)
class Namespace:
    """The tables stored under `<warehouse>/<name>`.

    `warehouse` is any URI that Spark can write to, so the same job runs against a local file system
    or an object store.
    """

    spark: SparkSession = field(repr=False)
    warehouse: str
    name: str = DEFAULT_NAMESPACE
    provider: str = "parquet"

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", normalize_catalog_name(self.name))
        # The catalog would resolve a relative path against its own default directory.
        object.__setattr__(
            self, "warehouse", storage.qualified_uri(self.spark, self.warehouse)
        )

    @property
    def location(self) -> str:
        """The root directory of the namespace's tables."""
        return storage.child_uri(self.warehouse, self.name)

    def create(self) -> Self:
        """Register the namespace at its location, unless it already exists there."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION :location",
            {"location": self.location},
        )
        catalog_location = self._location_of(self.name)
        if catalog_location != self.location:
            raise UnsafeWrite(
                f"{self.name} exists at {catalog_location}, and not at {self.location}"
            )
        return self

    def open(self) -> Self:
        """Register the namespace and all tables that earlier processes defined in it.

        No data files are read or modified. A table with a pending staged change stays unregistered
        until its writer, or `staging.recover_staged_change`, completes the change.
        """
        self.create()
        for name in definitions.list_defined_tables(self.spark, self.location):
            with suppress(UnsafeWrite):
                self.table(name).reopen()
        return self

    def close(self) -> None:
        """Unregister all tables from the catalog, as on process exit. `open` re-registers them."""
        tables = self.tables()
        if managed_names := [
            table.name for table in tables if table.describe().managed
        ]:
            raise UnsafeWrite(
                f"{managed_names} have no location, so their files would go with them"
            )
        for table in tables:
            table.unregister()

    def table(self, name: str) -> Table:
        """Return a handle to a table in this namespace. The table need not exist yet."""
        return Table(
            self.spark,
            self.name,
            self.location,
            normalize_catalog_name(name),
            self.provider,
        )

    def tables(self) -> list[Table]:
        """Return the tables registered in this namespace, ordered by name."""
        names = list_table_names(self.spark, self.name)
        return [
            Table(self.spark, self.name, self.location, name, self.provider)
            for name in names
        ]

    def reader(self) -> Self:
        """Return this namespace bound to a new session that shares only the catalog and storage."""
        return replace(self, spark=self.spark.newSession())

    def sql(self, statement: str, /, **parameters: object) -> DataFrame:
        """Run a Spark SQL query, binding its `:name` markers to `parameters`.

        Tables referenced by two- or three-part names reflect their latest completed write, with
        columns in declared order. Statements that are not read-only are rejected.

        Values are bound by Spark, which prevents SQL injection. For `IDENTIFIER(:name)` pass a
        name, a DataFrame or a Table. A datetime is bound as a string for
        `CAST(:name AS TIMESTAMP_NTZ)`, which avoids time zone conversion.
        """
        with ExitStack() as view_cleanup:
            bound_parameters = {
                name: self._bind(value, view_cleanup)
                for name, value in parameters.items()
            }
            return statements.run_query(
                self.spark, statement, bound_parameters, self._table_to_read
            )

    def inventory(self, *, filled: bool = False) -> DataFrame:
        """Return one row of catalog metadata per column, with its table's directory and row count.

        `folder` is relative to the namespace, or a full URI for a table stored elsewhere. `filled`
        adds each column's non-null count as `filled_rows`, which requires a full scan.
        """
        empty_df = create_dataframe(self.spark, [], _INVENTORY_SCHEMA)
        table_inventories = (
            self._inventory_of(table, filled) for table in self.tables()
        )
        inventory_df = reduce(DataFrame.unionByName, table_inventories, empty_df)
        return inventory_df if filled else inventory_df.drop("filled_rows")

    def _inventory_of(self, table: Table, filled: bool) -> DataFrame:
        info, df = table.describe(), table.read()
        columns = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
                F.lit(name in info.partition_by).alias("is_partition"),
                F.count(named(name) if filled else F.lit(None)).alias("filled_rows"),
            )
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(
            F.count("*").alias("row_count"), F.array(*columns).alias("columns")
        ).select(
            F.lit(table.name).alias("table_name"),
            F.inline("columns"),
            F.lit(info.location.removeprefix(f"{self.location}/")).alias("folder"),
            "row_count",
        )

    def _table_to_read(self, namespace: str, name: str) -> Table:
        return Table(
            self.spark, namespace, storage.child_uri(self.warehouse, namespace), name
        )

    def _location_of(self, namespace: str) -> str:
        catalog_location = dict(
            self.spark.sql(f"DESCRIBE SCHEMA {quoted(namespace)}").collect()
        )["Location"]
        return storage.qualified_uri(self.spark, unquote(catalog_location))

    def _bind(self, value: object, view_cleanup: ExitStack) -> object:
        if isinstance(value, Table):
            return value.sql_name
        if isinstance(value, DataFrame):
            view_name = f"parameter_{uuid.uuid4().hex}"
            value.createTempView(view_name)
            view_cleanup.callback(self.spark.catalog.dropTempView, view_name)
            return view_name
        return value.isoformat(sep=" ") if isinstance(value, datetime) else value
