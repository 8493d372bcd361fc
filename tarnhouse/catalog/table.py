"""A Spark catalog table, with DDL, read and direct (unstaged) write operations."""

import json
import secrets
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tarnhouse import storage
from tarnhouse.catalog import definitions
from tarnhouse.catalog.definitions import TableDefinition
from tarnhouse.catalog.files import reads_from, reconcile_with_files
from tarnhouse.catalog.partitions import (
    SURROGATE_REQUIRED_MESSAGE,
    ORIGINAL_VALUE_PREFIX,
    Partition,
    encode_partition_columns,
    in_partitions,
    parse_partition,
    encode_partition,
    get_string_columns,
)
from tarnhouse.errors import SchemaMismatch, TarnhouseError, UnsafeWrite
from tarnhouse.functions.names import normalize_catalog_name, named, quoted
from tarnhouse.plans.writing import rebalance_partitions, partitioned_write_settings
from tarnhouse.schemas import Schema, as_struct, conform_to_schema, create_dataframe
from tarnhouse.session import create_isolated_session, with_settings

# Stores the declared column order, because Spark moves partition columns to the end of the schema.
COLUMN_ORDER_PROPERTY = "tarnhouse.column_order"
# Set on tables whose files are externally owned.
READ_ONLY_PROPERTY = "tarnhouse.read_only"
# Unique table ID, regenerated each time an empty table is created under a name.
IDENTITY_PROPERTY = "tarnhouse.identity"
# Identifies the staging tables created by `tarnhouse.catalog.staging`.
STAGING_MARKER = "_staged_"
# Hidden metadata column holding the number of the load that inserted each row.
LOAD_NO_COLUMN = "_load_no"

_STRING_PARTITIONS_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}
_PARTITIONS_PER_STATEMENT = 1000


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table. `columns` lists the declared columns in declared order."""

    columns: tuple[str, ...]
    hidden_columns: tuple[str, ...]
    partition_by: tuple[str, ...]
    location: str
    managed: bool
    properties: Mapping[str, str]


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table, which may not exist yet. Get one from `Namespace.table`.

    The handle is stateless: every call queries the catalog, so it sees writes from other sessions.
    Concurrent writers are not supported. Only staging sets `publishing`, on the handle it uses to
    write to a table that it has locked against other writes.
    """

    spark: SparkSession = field(repr=False)
    namespace: str
    namespace_location: str
    name: str
    provider: str = "parquet"
    publishing: bool = False

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def sql_name(self) -> str:
        """The namespace-qualified table name, quoted for use in SQL."""
        return f"{quoted(self.namespace)}.{quoted(self.name)}"

    @property
    def folder(self) -> str:
        """The table's default location, `<warehouse>/<namespace>/<table>`."""
        return storage.child_uri(self.namespace_location, self.name)

    def sibling(self, suffix: str) -> Self:
        """Return the table `<name>_<suffix>` in this namespace, for side outputs and metadata."""
        return replace(self, name=normalize_catalog_name(f"{self.name}_{suffix}"))

    def siblings(self, prefix: str) -> list[Self]:
        """Return the existing sibling tables whose suffix starts with `prefix`."""
        names = list_table_names(self.spark, self.namespace, self.sibling(prefix).name)
        return [replace(self, name=name) for name in names]

    # DDL and metadata

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name)

    def describe(self) -> TableInfo:
        """Return the table's current catalog metadata."""
        describe_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON")
        entry = json.loads(describe_df.collect()[0][0])
        properties = entry.get("table_properties", {})
        stored = [column["name"] for column in entry["columns"]]
        declared = [
            c
            for c in json.loads(properties.get(COLUMN_ORDER_PROPERTY, "[]"))
            if c in stored
        ]
        partition_by = tuple(entry.get("partition_columns", ()))
        hidden = {
            LOAD_NO_COLUMN,
            *(ORIGINAL_VALUE_PREFIX + name for name in partition_by),
        }
        return TableInfo(
            columns=tuple(
                name for name in dict.fromkeys(declared + stored) if name not in hidden
            ),
            hidden_columns=tuple(name for name in stored if name in hidden),
            partition_by=partition_by,
            location=entry.get("location", ""),
            managed=entry["type"] == "MANAGED",
            properties=properties,
        )

    def definition(self) -> TableDefinition:
        """Return the definition needed to re-register the table in its current state."""
        info = self.describe()
        self.refresh()
        schema = as_struct(self.spark.table(self.sql_name).schema)
        return TableDefinition(
            columns=StructType(
                [schema[c] for c in info.columns + info.hidden_columns]
            ).toDDL(),
            partition_by=list(info.partition_by),
            provider=self.provider,
            location=None if info.managed else self._unless_own_folder(info.location),
            managed=info.managed,
            properties={
                key: value
                for key, value in info.properties.items()
                if key != COLUMN_ORDER_PROPERTY
            },
        )

    def stored_definition(self) -> TableDefinition | None:
        """Load the definition persisted in the warehouse for this table name, if any."""
        return definitions.load(self.spark, self.namespace_location, self.name)

    def store_definition(self, definition: TableDefinition) -> None:
        """Persist a definition to the warehouse. Staging tables are defined only in the catalog."""
        if f"_{STAGING_MARKER}" not in self.name:
            definitions.save(self.spark, self.namespace_location, self.name, definition)

    def create(
        self,
        schema: Schema,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> Self:
        """Create a new, empty table.

        Without `location` the table is managed: it is stored under the namespace location, and
        dropping it deletes its files. The directory must be empty, since leftover files would be
        read as table data.
        """
        table_uri = location or self.folder
        if storage.has_content(self.spark, table_uri):
            self._refuse_if_interrupted()
            raise UnsafeWrite(f"{table_uri} is not empty; use recover() or rebuild()")
        self._define(as_struct(schema), partition_by, location)
        return self

    def reopen(self) -> bool:
        """Register the table from its stored definition if needed; return whether it now exists."""
        if self.exists():
            return True
        definition = self._refuse_if_interrupted()
        if definition is None or definition.dropped:
            return False
        self.register(definition)
        return True

    def register(self, definition: TableDefinition) -> None:
        """Register the table over its files, or add missing columns if it is already registered."""
        if self.exists():
            info = self.describe()
            existing = info.columns + info.hidden_columns
            if missing := [
                c for c in as_struct(definition.columns) if c.name not in existing
            ]:
                self._alter(f"ADD COLUMNS ({StructType(missing).toDDL()})")
            return
        # Spark can only create a managed table in an empty directory.
        has_files = storage.has_content(self.spark, definition.location or self.folder)
        self._enter(replace(definition, managed=definition.managed and not has_files))
        if has_files:
            self.sync_partitions()

    def unregister(self) -> None:
        """Drop the catalog entry, and a managed table's files, but keep the stored definition."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def recover(
        self,
        schema: Schema,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> Self:
        """Re-register the table over its existing files and partitions without rewriting data.

        Columns found in the files but missing from `schema` are appended to the schema.
        """
        if not self.exists():
            previous = self._refuse_if_interrupted()
            table_uri = storage.qualified_uri(self.spark, location or self.folder)
            if not storage.exists(self.spark, table_uri):
                raise TarnhouseError(f"there is nothing to recover at {table_uri}")
            struct = as_struct(schema)
            struct = reconcile_with_files(
                self.spark, table_uri, self.provider, struct, partition_by
            )
            same_location = (
                previous is not None
                and previous.location == self._unless_own_folder(table_uri)
            )
            self._define(
                struct,
                partition_by,
                table_uri,
                previous.properties if same_location else None,
            )
        self.sync_partitions()
        return self

    def ensure(self, schema: Schema, partition_by: Sequence[str] = ()) -> Self:
        """Create the table if it doesn't exist, or recover it if only its catalog entry is gone."""
        if self.reopen():
            if partition_by and self.describe().partition_by != tuple(partition_by):
                raise SchemaMismatch(
                    f"{self} exists, but isn't partitioned by {partition_by}"
                )
            return self
        if storage.has_content(self.spark, self.folder):
            return self.recover(schema, partition_by)
        return self.create(schema, partition_by)

    def attach(
        self, location: str, schema: Schema | None = None, *, evolved: bool = False
    ) -> Self:
        """Register a read-only external table over existing files, without copying them.

        With `schema`, the files are treated as unpartitioned. Otherwise partition values are read
        as strings, and the schema is inferred from one file, or merged from all files if `evolved`.
        """
        if not storage.exists(self.spark, location):
            raise TarnhouseError(f"there is nothing to attach at {location}")
        columns = f"({as_struct(schema).toDDL()})" if schema else ""
        using = f"USING {quoted(self.provider)} OPTIONS (mergeSchema = {evolved})"
        session = (
            self.spark
            if schema
            else create_isolated_session(self.spark, _STRING_PARTITIONS_CONF)
        )
        session.sql(
            f"CREATE TABLE {self.sql_name} {columns} {using} "
            f"LOCATION :location TBLPROPERTIES ('{READ_ONLY_PROPERTY}' = 'true')",
            {"location": storage.qualified_uri(self.spark, location)},
        )
        if not schema:
            self.sync_partitions()
        return self

    def drop(self) -> None:
        """Remove the table, if it exists. Files at an explicit location stay."""
        definition = self.stored_definition()
        is_attached = (
            definition
            and self.exists()
            and READ_ONLY_PROPERTY in self.describe().properties
        )
        if definition and not definition.dropped and not is_attached:
            self.store_definition(replace(definition, dropped=True, change=None))
        self.unregister()

    def add_column(self, name: str, data_type: DataType | str) -> None:
        """Append a nullable column without rewriting files. It reads as null for existing rows."""
        parsed_type = (
            DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type
        )
        self.add_columns(StructType().add(name, parsed_type))

    def add_columns(self, columns: Schema) -> None:
        """Add columns in one ALTER TABLE. Fail if any name already exists (case-insensitive)."""
        new_fields = as_struct(columns)
        existing = {name.lower() for name in self.describe_for_write().columns}
        duplicates = [name for name in new_fields.names if name.lower() in existing]
        if duplicates:
            raise SchemaMismatch(f"{self} already has the columns {duplicates}")
        self._alter(f"ADD COLUMNS ({new_fields.toDDL()})")
        self.store_definition(self.definition())

    def set_property(self, key: str, value: str | None) -> None:
        """Set a table property, or unset it if `value` is None."""
        self.describe_for_write()
        if value is None:
            self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({quoted(key)})")
        else:
            self._alter(f"SET TBLPROPERTIES ({quoted(key)} = :value)", {"value": value})
        self.store_definition(self.definition())

    def describe_for_write(self) -> TableInfo:
        """Return catalog metadata, or raise UnsafeWrite if the table is not currently writable."""
        info = self.describe()
        if READ_ONLY_PROPERTY in info.properties:
            raise UnsafeWrite(f"{self} is attached read-only")
        self._refuse_if_interrupted()
        return info

    # Partitions

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog, without reading data."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        return {parse_partition(row.partition) for row in rows}

    def sync_partitions(self) -> None:
        """Sync the catalog's partitions with the partition directories in storage."""
        if self.describe().partition_by:
            self.spark.sql(f"REPAIR TABLE {self.sql_name} SYNC PARTITIONS")

    def add_partitions(self, partitions: Collection[Partition]) -> None:
        """Register partitions whose directories already exist, without scanning the others."""
        self._alter_partitions("ADD IF NOT EXISTS", " ", list(partitions))

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions from the catalog and delete their data from storage."""
        if not partitions:
            return
        info = self.describe_for_write()
        requested = {
            encode_partition(info.partition_by, partition) for partition in partitions
        }
        to_drop = list(requested & self.partitions())
        if not info.managed:
            # Dropping an external table's partition leaves its files behind, so the old rows
            # would reappear on the next append to that partition.
            empty_df = create_dataframe(
                self.spark, [], self.read().drop(*info.partition_by).schema
            )
            for partition in to_drop:
                (clause,), params = _partition_clauses(info.partition_by, [partition])
                overwrite_sql = (
                    f"{self._insert('static')} {clause} BY NAME SELECT * FROM {{rows}}"
                )
                self.spark.sql(overwrite_sql, params, rows=empty_df)
        self._alter_partitions("DROP IF EXISTS", ", ", to_drop)

    # Reads

    def refresh(self) -> None:
        """Invalidate this session's cached schema and file listing for the table."""
        self.spark.catalog.refreshTable(self.sql_name)

    def read(self, *, bookkeeping: bool = False) -> DataFrame:
        """Read the table as of the last committed write, with its declared columns in order.

        `bookkeeping` includes LOAD_NO_COLUMN if present. Rows written back must preserve it.
        """
        self.refresh()
        return _select_declared_columns(
            self.spark.table(self.sql_name), self.describe(), bookkeeping
        )

    def read_partitions(
        self, requested: Iterable[Partition | str | None], *, bookkeeping: bool = False
    ) -> DataFrame:
        """Read the requested partitions. All others are pruned without being listed or opened.

        With a single partition column, a partition can be given as a scalar instead of a tuple.
        """
        info = self.describe()
        columns = info.partition_by
        partitions = {
            entry if isinstance(entry, tuple) else (entry,) for entry in requested
        }
        if any(len(partition) != len(columns) for partition in partitions):
            raise ValueError(
                f"a partition of {self} needs one value for each of {list(columns)}"
            )
        self.refresh()
        predicate = in_partitions(
            columns, [encode_partition(columns, p) for p in partitions]
        )
        return _select_declared_columns(
            self.spark.table(self.sql_name).filter(predicate), info, bookkeeping
        )

    # Writes

    def append(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append rows, resolving columns by name and assigning partitions dynamically.

        Pass `rebalance=False` if `df` is already partitioned into one task per output file.
        """
        self._write(self._insert(), df, rebalance)

    def insert_values(self, rows: Iterable[Sequence]) -> None:
        """Append literal rows, whose values are given in declared column order."""
        self.append(create_dataframe(self.spark, rows, self.read().schema))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite everything at the table's location, including partitions absent from `df`."""
        self._write(self._insert(overwrite="static"), df)

    def truncate(self) -> None:
        """Delete all rows from storage. Spark's TRUNCATE does not support external tables."""
        # An empty write must be partitioned, otherwise it still produces a data file.
        empty_writer = create_dataframe(
            self.spark, [], "value INT, part INT"
        ).write.partitionBy("part")
        location = self.describe_for_write().location
        empty_writer.save(
            location, self.provider, "overwrite", partitionOverwriteMode="static"
        )
        self.sync_partitions()

    def overwrite_partitions(self, df: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Pass `rebalance=False` if `df` is already partitioned into one task per output file.
        """
        if not self.describe().partition_by:
            raise UnsafeWrite(
                f"{self} has no partitions, so all of it would be overwritten"
            )
        self._write(self._insert(overwrite="dynamic"), df, rebalance)

    def rebuild(
        self,
        df: DataFrame,
        schema: Schema | None = None,
        partition_by: Sequence[str] = (),
        location: str | None = None,
    ) -> Self:
        """Drop the table, recreate it at `location` or its default location, and load `df`.

        The load overwrites any data from earlier or interrupted runs. Readers see an empty table
        until it finishes; `staging.replace_table` avoids that, and accepts input read from the
        table itself. A custom `location` must be empty or have previously belonged to this table.
        """
        struct = as_struct(schema or df.schema)
        df = conform_to_schema(df, struct)
        _require_partition_columns(struct, partition_by)
        table_uri = (
            storage.qualified_uri(self.spark, location) if location else self.folder
        )
        if table_uri != self.folder and storage.has_content(self.spark, table_uri):
            previous = self.stored_definition()
            if previous is None or previous.location != table_uri:
                raise UnsafeWrite(
                    f"{table_uri} is not empty, and has never held {self}"
                )
        affected_uris = [table_uri]
        if self.exists():
            affected_uris.append(
                replace(self, publishing=True).describe_for_write().location
            )
        if reads_from(
            df, [uri for uri in affected_uris if storage.has_content(self.spark, uri)]
        ):
            raise UnsafeWrite(
                f"{self} can't be rebuilt from itself; use staging.replace_table()"
            )
        self.drop()
        self._define(struct, partition_by, table_uri)
        self.overwrite(df)
        return self

    def _refuse_if_interrupted(self) -> TableDefinition | None:
        """Return the stored definition, or raise UnsafeWrite if a staged change was interrupted."""
        definition = self.stored_definition()
        if definition and definition.change and not self.publishing:
            raise UnsafeWrite(
                f"a change to {self} was interrupted; call staging.resume() first"
            )
        return definition

    def _unless_own_folder(self, location: str) -> str | None:
        qualified = storage.qualified_uri(self.spark, location)
        return None if qualified == self.folder else qualified

    def _define(
        self,
        schema: StructType,
        partition_by: Sequence[str],
        location: str | None,
        properties: dict[str, str] | None = None,
    ) -> None:
        _require_partition_columns(schema, partition_by)
        self._refuse_if_interrupted()
        definition = TableDefinition(
            columns=schema.toDDL(),
            partition_by=list(partition_by),
            provider=self.provider,
            location=location and self._unless_own_folder(location),
            managed=location is None,
            properties=properties or {IDENTITY_PROPERTY: uuid.uuid4().hex},
        )
        self._enter(definition)
        self.store_definition(definition)

    def _enter(self, definition: TableDefinition) -> None:
        using = f"USING {quoted(definition.provider)}"
        clauses = [f"CREATE TABLE {self.sql_name} ({definition.columns}) {using}"]
        params = {}
        if definition.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, definition.partition_by))})"
            )
        if not definition.managed:
            params["location"] = definition.location or self.folder
            storage.make_folder(self.spark, params["location"])
            clauses.append("LOCATION :location")
        column_order = json.dumps(as_struct(definition.columns).names)
        properties = {**definition.properties, COLUMN_ORDER_PROPERTY: column_order}
        params |= {f"property{i}": value for i, value in enumerate(properties.values())}
        assignments = (
            f"{quoted(key)} = :property{i}" for i, key in enumerate(properties)
        )
        self.spark.sql(
            " ".join([*clauses, f"TBLPROPERTIES ({', '.join(assignments)})"]), params
        )

    def _alter(
        self, action: str, params: Mapping[str, str | None] | None = None
    ) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {action}", params)

    def _alter_partitions(
        self, action: str, separator: str, partitions: list[Partition]
    ) -> None:
        for offset in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
            batch = partitions[offset : offset + _PARTITIONS_PER_STATEMENT]
            clauses, params = _partition_clauses(self.describe().partition_by, batch)
            self._alter(f"{action} {separator.join(clauses)}", params)

    def _insert(self, overwrite: str | None = None) -> str:
        """Build an INSERT clause that is independent of session config and previous writes."""
        # By default all writes to a table share one temporary directory, so a job commit would
        # also publish the output of completed tasks left there by a killed job.
        options = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbelow(2**31)}'"
        )
        if overwrite:
            options += f", partitionOverwriteMode = '{overwrite}'"
        return f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {self.sql_name} WITH ({options})"

    def _write(self, insert_clause: str, df: DataFrame, rebalance: bool = True) -> None:
        info = self.describe_for_write()
        try:
            self._run_insert(insert_clause, df, info.partition_by, rebalance)
        except (PySparkException, Py4JJavaError) as error:
            # Partition values that need a surrogate are too rare to justify scanning every load or
            # adding hidden columns to every table. Nothing was committed, so retrying is safe.
            original_value_columns = [
                ORIGINAL_VALUE_PREFIX + name
                for name in get_string_columns(self.read(), info.partition_by)
            ]
            if SURROGATE_REQUIRED_MESSAGE not in str(error) or set(
                original_value_columns
            ) <= set(info.hidden_columns):
                raise
            self.add_columns(
                ", ".join(f"{quoted(name)} STRING" for name in original_value_columns)
            )
            self._run_insert(insert_clause, df, info.partition_by, rebalance)

    def _run_insert(
        self,
        insert_clause: str,
        df: DataFrame,
        partition_by: Sequence[str],
        rebalance: bool,
    ) -> None:
        # A streaming micro-batch has its own session, the only one that can reference it in SQL.
        df.sparkSession.catalog.refreshTable(self.sql_name)
        df = conform_to_schema(df, df.sparkSession.table(self.sql_name).schema)
        df = encode_partition_columns(df, partition_by)
        if partition_by and rebalance:
            df = with_settings(df, partitioned_write_settings(df))
            df = rebalance_partitions(df, partition_by)
        df.sparkSession.sql(f"{insert_clause} BY NAME SELECT * FROM {{rows}}", rows=df)
        if df.sparkSession is not self.spark:
            self.refresh()


def list_table_names(
    spark: SparkSession, namespace: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of the tables in `namespace` that start with `prefix`."""
    tables_df = spark.sql(
        f"SHOW TABLES IN {quoted(namespace)} LIKE :start", {"start": f"{prefix}*"}
    )
    # SHOW TABLES also lists temporary views, with an empty namespace. `isTemporary` is unreliable:
    # it is false for a view that another thread has just dropped.
    return sorted(row.tableName for row in tables_df.collect() if row.namespace)


def _select_declared_columns(
    df: DataFrame, info: TableInfo, bookkeeping: bool
) -> DataFrame:
    names = [
        *info.columns,
        *(
            [LOAD_NO_COLUMN]
            if bookkeeping and LOAD_NO_COLUMN in info.hidden_columns
            else []
        ),
    ]
    for name in info.partition_by:
        if ORIGINAL_VALUE_PREFIX + name in info.hidden_columns:
            df = df.withColumn(
                name, F.coalesce(named(ORIGINAL_VALUE_PREFIX + name), named(name))
            )
    return df.select(*map(named, names))


def _require_partition_columns(schema: StructType, partition_by: Sequence[str]) -> None:
    if not set(partition_by) < set(schema.names):
        raise SchemaMismatch(
            f"{list(partition_by)} must be some, but not all, of {schema.names}"
        )


def _partition_clauses(
    columns: Sequence[str], partitions: Collection[Partition]
) -> tuple[list[str], dict[str, str | None]]:
    """Return a PARTITION clause for each partition, and the parameter values to bind."""
    clauses, params = [], {}
    for partition in partitions:
        assignments = []
        for column, value in zip(columns, partition, strict=True):
            marker = f"value{len(params)}"
            params[marker] = value
            assignments.append(f"{quoted(column)} = :{marker}")
        clauses.append(f"PARTITION ({', '.join(assignments)})")
    return clauses, params
