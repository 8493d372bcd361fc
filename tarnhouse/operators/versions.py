"""Versioned tables with time travel."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tarnhouse.catalog import Table
from tarnhouse.errors import UnknownVersion
from tarnhouse.functions.names import named
from tarnhouse.plans.joins import lookup_join
from tarnhouse.schemas import Schema, as_struct, create_dataframe
from tarnhouse.session import (
    create_isolated_session,
    get_shuffle_partitions,
    with_settings,
)

_VERSION_COLUMN = "_version_no"
_LOG_SCHEMA = "version_no INT, description STRING, committed_at TIMESTAMP"

# Narrow rows take over ten times their compressed size in a hash table or a sort, so tasks that
# join or group them by key are sized well below Spark's defaults.
_TASK_BYTES = 8 * 2**20
_TASK_ROWS = 500_000


@dataclass(frozen=True)
class VersionedTable:
    """A versioned multiset of rows that supports appends and deletes by `key`.

    It is backed by three regular tables: added rows, deleted keys and the commit log. Each version
    stores only its delta and never modifies data from earlier versions. A version becomes visible
    only once it is in the log, so readers never see an interrupted commit.
    """

    table: Table
    key: str

    def ensure(self, schema: Schema) -> Self:
        """Create the table, with no versions, if it does not exist."""
        struct = as_struct(schema)
        version_field = StructField(_VERSION_COLUMN, IntegerType())
        self._added.ensure(StructType([*struct, version_field]), [_VERSION_COLUMN])
        self._deleted.ensure(
            StructType([struct[self.key], version_field]), [_VERSION_COLUMN]
        )
        self._log.ensure(_LOG_SCHEMA)
        return self

    def commit(
        self,
        description: str,
        *,
        delete: DataFrame | None = None,
        add: DataFrame | None = None,
    ) -> int:
        """Delete rows whose key is in `delete`, append `add`, and return the new version number."""
        version_no = self.newest() + 1
        deleted_keys = (
            None
            if delete is None
            else delete.select(named(self.key)).dropna().distinct()
        )
        for backing_table, df in ((self._deleted, deleted_keys), (self._added, add)):
            # An interrupted commit may have left data under the same version number.
            backing_table.drop_partitions(
                backing_table.partitions() & {(str(version_no),)}
            )
            if df is not None:
                versioned = df.withColumn(_VERSION_COLUMN, F.lit(version_no))
                # Limit row groups to the task size, since readers can't split them.
                versioned = with_settings(
                    versioned, {"parquet.block.size": str(_TASK_BYTES)}
                )
                backing_table.overwrite_partitions(versioned, rebalance=False)
        log_entry = create_dataframe(
            self.table.spark, [(version_no, description, None)], _LOG_SCHEMA
        )
        self._log.append(log_entry.withColumn("committed_at", F.current_timestamp()))
        return version_no

    def history(self) -> DataFrame:
        """Return one row per version, with `version_no`, `description` and `committed_at`."""
        return self._log.read()

    def newest(self) -> int:
        """Return the latest version number, or 0 before the first commit."""
        return self.history().agg(F.max("version_no")).first()[0] or 0

    def read(self, version_no: int | None = None) -> DataFrame:
        """Read the table as of `version_no`, which defaults to the latest version."""
        version_no = self._existing(version_no)
        deletions = self._deleted.read().filter(F.col(_VERSION_COLUMN) <= version_no)
        latest_deletions = deletions.groupBy(named(self.key)).agg(
            F.max(_VERSION_COLUMN).alias("_deleted_in")
        )
        joined = lookup_join(self._added.read(), latest_deletions, [self.key])
        return joined.filter(
            _is_visible_in_version(version_no, F.col("_deleted_in"))
        ).drop(_VERSION_COLUMN, "_deleted_in")

    def in_small_tasks(self) -> Self:
        """Return this table in an isolated session that scales task count rather than task size.

        Use it for operations that hold per-key state, such as counting distinct keys.
        """
        spark = self.table.spark
        num_partitions = max(
            get_shuffle_partitions(spark), self._added.read().count() // _TASK_ROWS
        )
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.files.maxPartitionBytes": str(_TASK_BYTES),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
                _TASK_BYTES // 8
            ),
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
                2 * _TASK_BYTES
            ),
        }
        return replace(
            self,
            table=replace(self.table, spark=create_isolated_session(spark, settings)),
        )

    def diff(self, old_version: int, new_version: int) -> DataFrame:
        """Return the rows whose counts differ between versions, with `old_copies` and `new_copies`.

        Both versions are counted in a single scan, and only for keys modified between them.
        """
        min_version, max_version = sorted(
            map(self._existing, (old_version, new_version))
        )
        version_col = F.col(_VERSION_COLUMN)
        key_col = named(self.key)
        added = self._added.read().filter(version_col <= max_version)
        deletions = (
            self._deleted.read()
            .filter(version_col <= max_version)
            .withColumn("_deleted_in", version_col)
        )
        inserted_keys = added.filter(version_col > min_version).select(
            key_col, version_col
        )

        def get_last_delete_version(version_no: int) -> Column:
            return F.max(F.when(version_col <= version_no, F.col("_deleted_in")))

        modified_keys = (
            inserted_keys.unionByName(deletions, allowMissingColumns=True)
            .groupBy(key_col)
            .agg(
                F.max(version_col).alias("_written_in"),
                get_last_delete_version(old_version).alias("_old_deletion"),
                get_last_delete_version(new_version).alias("_new_deletion"),
            )
            .filter(F.col("_written_in") > min_version)
        )
        return (
            lookup_join(added, modified_keys, [self.key], "inner", null_matches=True)
            .groupBy(*map(named, added.drop(_VERSION_COLUMN).columns))
            .agg(
                F.count_if(
                    _is_visible_in_version(old_version, F.col("_old_deletion"))
                ).alias("old_copies"),
                F.count_if(
                    _is_visible_in_version(new_version, F.col("_new_deletion"))
                ).alias("new_copies"),
            )
            .filter(F.col("old_copies") != F.col("new_copies"))
        )

    def _existing(self, version_no: int | None) -> int:
        latest = self.newest()
        version_no = latest if version_no is None else version_no
        if not 1 <= version_no <= latest:
            raise UnknownVersion(
                f"{self.table} has {latest} versions, and no version {version_no}"
            )
        return version_no

    @property
    def _added(self) -> Table:
        return self.table.sibling("added")

    @property
    def _deleted(self) -> Table:
        return self.table.sibling("deleted")

    @property
    def _log(self) -> Table:
        return self.table.sibling("versions")


def _is_visible_in_version(version_no: int, last_delete_version: Column) -> Column:
    """Check whether an added row is visible in `version_no`.

    `last_delete_version` is the latest version up to `version_no` that deleted the row's key.
    """
    insert_version = F.col(_VERSION_COLUMN)
    return (insert_version <= version_no) & (
        last_delete_version.isNull() | (last_delete_version <= insert_version)
    )
