"""Size-bounded sharding using extendible hashing (Fagin et al., TODS 1979).

A shard holds the rows whose key hashes share a bit prefix. Starting from a single bucket, only
buckets over the byte limit are split on their next bit. As a result, when rows are added, every
shard that is still within the limit keeps its name and its rows.

The directory maps each slot, a fixed-length hash prefix, to its shard. It is a DataFrame computed
from the total bytes per slot. An oversized slot points to a directory page for the next bits,
which prevents a few large rows from doubling the whole directory.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.names import named
from tarnhouse.llm.columns import private_name
from tarnhouse.plans.joins import broadcast_if_small, semi_join
from tarnhouse.plans.scratch import ScratchSpace, materialize

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
# The root directory has about 2**_SPARE_BITS slots per full shard; a page has 2**_PAGE_BITS slots.
_SPARE_BITS = 2
_PAGE_BITS = 6
# Conservative estimate of the broadcast size of one slot.
_SLOT_BYTES = 128


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add n_bytes (the UTF-8 size of `text`), shard, shard_depth and shard_bytes to every row.

    A shard's name is "s" followed by its prefix bits. Rows with the same key, including null, share
    a shard unless that key alone exceeds the limit; they are then salted across overflow shards,
    whose names append a second "s" and more bits. Only a single-row shard can exceed the limit.
    Null text counts as 0 bytes, an empty table has no shards, and input columns with the same name
    as an output column are overwritten.
    """
    assigned, _ = _assign(docs, max_bytes, key)
    return assigned


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write one Parquet file per shard to `<output_dir>/shard=<name>/` and return the written rows.

    There are at least as many tasks as shards, so the data per task doesn't grow with the table.
    Fails if `output_dir` already exists.
    """
    assigned, n_buckets = _assign(docs, max_bytes, key)
    n_bits = max(n_buckets - 1, 1).bit_length()
    repartitioned = assigned.repartitionById(
        2**n_bits, _shard_partition_id(F.col("shard"), n_bits)
    )
    repartitioned.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _shard_partition_id(shard: Column, n_bits: int) -> Column:
    """Return the first `n_bits` of the shard's prefix, offset by those of its overflow prefix.

    Prefixes are evenly spaced, whereas hashing the name would assign many shards to some tasks.
    """

    def add_prefix_offset(acc: Column, prefix: Column) -> Column:
        return acc + F.conv(F.rpad(prefix, n_bits, "0"), 2, 10).cast("int")

    return F.aggregate(F.split(shard, "s"), F.lit(0), add_prefix_offset)


def _assign(
    docs: DataFrame, max_bytes: int, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with shard columns, and the bucket count including overflowing buckets."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    bucket_col, salt_col, overflow_col = map(
        private_name, ("bucket", "salt", "overflow")
    )
    key_hash = F.xxhash64(*map(named, key))
    bucketed, n_buckets, has_overflow = _with_bucket(
        docs, key_hash, row_bytes, max_bytes, bucket_col
    )
    bucket = F.col(bucket_col)
    if has_overflow:
        is_oversized = _is_overflowing(bucket, max_bytes)
        # Salt by row id to separate identical rows. The id is stable only once materialized.
        row_id = F.monotonically_increasing_id()
        salted = materialize(bucketed.filter(is_oversized).withColumn(salt_col, row_id))
        rebucketed, n_sub_buckets, _ = _with_bucket(
            salted, F.xxhash64(salt_col), row_bytes, max_bytes, overflow_col
        )
        n_buckets += n_sub_buckets
        sub_bucket = F.col(overflow_col)
        nested = sub_bucket.withField(
            "name", F.concat(bucket["name"], sub_bucket["name"])
        ).withField("depth", bucket["depth"] + sub_bucket["depth"])
        bucketed = bucketed.filter(~is_oversized).union(
            rebucketed.withColumn(bucket_col, nested).drop(salt_col, overflow_col)
        )
    shard_columns = {
        "n_bytes": row_bytes,
        "shard": bucket["name"],
        "shard_depth": bucket["depth"],
        "shard_bytes": bucket["bytes"],
    }
    return bucketed.withColumns(shard_columns).drop(bucket_col), n_buckets


def _with_bucket(
    df: DataFrame, key_hash: Column, row_bytes: Column, max_bytes: int, output_col: str
) -> tuple[DataFrame, int, bool]:
    """Return `df` with buckets in `output_col`, the bucket count, and whether any overflows."""
    key_hash = F.shiftrightunsigned(key_hash, 64 - _HASH_BITS)
    sizes = df.select(key_hash.alias("hash"), row_bytes.alias("bytes"))
    bucket_cols = []
    n_buckets = 0
    has_overflow = False
    for depth, directory in _build_directories(sizes, max_bytes):
        n_slots, n_level_buckets, n_overflowing = directory.agg(
            F.count("*"),
            F.count_distinct("bucket.name"),
            F.count_if(_is_overflowing(F.col("bucket"), max_bytes)),
        ).first()
        slot_col = private_name("slot")
        bucket_col = private_name("bucket")
        entries = broadcast_if_small(
            directory.toDF(slot_col, bucket_col), n_slots * _SLOT_BYTES
        )
        df = df.join(
            entries, _hash_prefix(key_hash, depth) == F.col(slot_col), "left"
        ).drop(slot_col)
        bucket_cols.append(bucket_col)
        n_buckets += n_level_buckets
        has_overflow |= n_overflowing > 0
    return (
        df.withColumn(output_col, F.coalesce(*bucket_cols)).drop(*bucket_cols),
        n_buckets,
        has_overflow,
    )


def _build_directories(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's depth (slot prefix length in bits) and its (slot, bucket) directory."""
    with ScratchSpace(sizes.sparkSession) as scratch:
        pending = scratch.keep(sizes)
        n_full_shards = (pending.agg(F.sum("bytes")).first()[0] or 0) // max_bytes
        # Cap at the row count, or rows far above the limit would allocate more slots than rows.
        min_depth, depth = (
            0,
            min(n_full_shards, pending.count()).bit_length() + _SPARE_BITS,
        )
        while True:
            pending = pending.withColumn("slot", _hash_prefix(F.col("hash"), depth))
            row_stats = pending.selectExpr(
                "*", "1 AS rows", "hash AS low", "hash AS high"
            )
            slots = scratch.keep(row_stats.groupBy("slot").agg(*_bucket_aggregates()))
            yield depth, materialize(
                _build_directory(slots, min_depth, depth, max_bytes)
            )
            oversized = slots.filter(
                _should_split(*map(F.col, ("bytes", "low", "high")), max_bytes)
            )
            if oversized.isEmpty():
                return
            pending = scratch.keep(semi_join(pending, oversized.select("slot")))
            min_depth, depth = depth + 1, min(depth + _PAGE_BITS, _HASH_BITS)


def _build_directory(
    slots: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map slots to leaf buckets (unsplit, with a split parent) of `min_depth` to `depth` bits."""
    buckets = (
        slots.withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(depth))))
        .groupBy("depth", F.expr(f"shiftright(slot, {depth} - depth)").alias("prefix"))
        .agg(*_bucket_aggregates())
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_stats = (
        agg.over(sibling_window)
        for agg in (F.sum("bytes"), F.min("low"), F.max("high"))
    )
    return (
        buckets.withColumn(
            "exists", (F.col("depth") == 0) | _should_split(*parent_stats, max_bytes)
        )
        .filter(
            F.col("exists")
            & ~_should_split(*map(F.col, ("bytes", "low", "high")), max_bytes)
        )
        .withColumn("span", F.expr(f"shiftleft(1L, {depth} - depth)"))
        .selectExpr(
            "explode(sequence(prefix * span, (prefix + 1) * span - 1)) AS slot",
            "struct('s' || lpad(bin(prefix), depth, '0') AS name, depth, bytes, rows) AS bucket",
        )
    )


def _bucket_aggregates() -> list[Column]:
    agg_funcs = {"bytes": F.sum, "rows": F.sum, "low": F.min, "high": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _hash_prefix(key_hash: Column, n_bits: int) -> Column:
    return F.shiftright(key_hash, _HASH_BITS - n_bits)


def _should_split(
    total_bytes: Column, min_hash: Column, max_hash: Column, max_bytes: int
) -> Column:
    return (total_bytes > max_bytes) & (min_hash < max_hash)


def _is_overflowing(bucket: Column, max_bytes: int) -> Column:
    return (bucket["bytes"] > max_bytes) & (bucket["rows"] > 1)
