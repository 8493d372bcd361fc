"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import named

BROADCAST_BYTES = 64 * 2**20


def broadcast_if_small(rows: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough in memory; otherwise a join will shuffle."""
    return F.broadcast(rows) if measured_bytes <= BROADCAST_BYTES else rows


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Force the next join with `rows` to be a sort-merge join, regardless of estimated size.

    Spark estimates stored data by its compressed size, and file paths are highly compressible.
    """
    return rows.hint("merge")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup`, which has at most one row per join key and may be of any size.

    Spark broadcasts the lookup if it is small, and otherwise shuffles both sides and splits skewed
    partitions. This skew join optimization requires both sides to come directly from a shuffle,
    which is not true of a lookup just grouped by the join key. Null-safe equality hashes
    differently from that grouping, so it forces a separate shuffle and keeps the optimization
    available. For the same reason, materialize between consecutive lookup joins on the same key.
    """
    if not null_matches:
        for name in join_keys:
            lookup = lookup.filter(named(name).isNotNull())
            if how in ("inner", "left_semi"):
                rows = rows.filter(named(name).isNotNull())
    aliases = {
        name: f"_lookup_key_{position}" for position, name in enumerate(join_keys)
    }
    conditions = [
        named(name).eqNullSafe(named(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, *, null_matches: bool = False
) -> DataFrame:
    """Return the rows that match `keys` on all of its columns. `keys` may contain duplicates."""
    return lookup_join(
        rows,
        _deduplicate_keys(keys),
        keys.columns,
        "left_semi",
        null_matches=null_matches,
    )


def anti_join(
    rows: DataFrame, keys: DataFrame, *, null_matches: bool = False
) -> DataFrame:
    """Return the rows whose key is not in `keys`; the complement of `semi_join`."""
    return lookup_join(
        rows,
        _deduplicate_keys(keys),
        keys.columns,
        "left_anti",
        null_matches=null_matches,
    )


def _deduplicate_keys(keys: DataFrame) -> DataFrame:
    # Deduplicate first: Spark can't split skewed partitions on the right of a semi or anti join.
    return keys.distinct()
