"""Tests that query plans stay parallel when data is skewed by a hot key or duplicate rows."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tarnhouse import TarnhouseError
from tarnhouse.plans import bags, ordering, scratch
from tarnhouse.plans.joins import lookup_join
from tarnhouse.queries import loads
from tarnhouse.session import with_settings
from tarnhouse.streaming.loads import filter_unseen_rows
from tests.support import row_counts, get_physical_plan, temporary_settings

# Make Spark plan for a few kilobytes as it would for gigabytes on a cluster.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which 75% of the rows have key 0."""
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(0).alias("key")
    with temporary_settings(spark, LARGE_TABLE_CONF):
        yield spark.range(40_000, numPartitions=16).select(
            key, F.md5(F.hex("id")).alias("text")
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(skewed, how):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
    assert len(joined_df.collect()) == (0 if how == "left_anti" else 40_000)
    assert "skew=true" in get_physical_plan(joined_df)


def test_hot_keys_are_split_into_balanced_ordered_slices(skewed):
    sliced_df = ordering.slice_hot_keys(skewed, "key", ["text"])
    assert sliced_df.filter("(key = 0) != (slice IS NOT NULL)").isEmpty()
    by_slice = sliced_df.filter("key = 0").groupBy("slice")
    ranges_df = by_slice.agg(F.min("text"), F.max("text"), F.count("*"))
    _, lower_bounds, upper_bounds, sizes = zip(*sorted(ranges_df.collect()))
    assert all(upper < lower for upper, lower in zip(upper_bounds, lower_bounds[1:]))
    assert max(sizes) < 40_000 / 6


def test_duplicate_rows_are_split_across_slices(skewed):
    duplicates_df = skewed.select(
        F.nullif("key", F.lit(0)).alias("key"), F.lit("same").alias("text")
    )
    sliced_df = ordering.slice_hot_keys(duplicates_df, "key", ["text"])
    assert max(row_counts(sliced_df.select("key", "slice")).values()) < 40_000 / 5


def test_schema_evolution_load_sorts_by_id_with_nulls_first(spark, awkward_dir):
    with temporary_settings(spark, LARGE_TABLE_CONF):
        ids = [
            row.id for row in loads.schema_evolution_load(spark, awkward_dir).collect()
        ]
    assert ids == sorted(ids, key=lambda id: (id is not None, id))


def test_add_row_numbers_orders_globally_without_single_partition(skewed):
    numbered_df = ordering.add_row_numbers(skewed.select("key"), ["key"])
    keys = sorted(row.key for row in skewed.collect())
    assert numbered_df.collect() == list(enumerate(keys, start=1))
    assert (
        max(row_counts(numbered_df.select(F.spark_partition_id())).values())
        < 40_000 / 4
    )


def test_missing_copies_are_distributed_across_partitions(spark, skewed):
    def make_duplicates(count: int):
        return spark.range(count).select(F.lit(None).cast("string").alias("label"))

    missing_df = bags.missing_copies(make_duplicates(450_007), make_duplicates(5))
    rows_per_partition = dict(
        missing_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(rows_per_partition.values()) == 450_002
    assert max(rows_per_partition.values()) <= 200_000


def test_scratch_space_removes_only_its_own_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    shared_folder = Path(scratch.get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    with scratch.ScratchSpace(spark) as scratch_space:
        assert scratch_space.keep(spark.range(2)).count() == 2
        assert len(set(shared_folder.iterdir()) - paths_before) == 1
    assert set(shared_folder.iterdir()) == paths_before
    assert row_counts(materialized_df) == Counter([(0,), (1,), (2,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(TarnhouseError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_with_settings_applies_to_dataframe_without_changing_session(spark):
    df = with_settings(spark.range(9), {"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert row_counts(df.select(F.current_timezone())) == Counter({("Asia/Tokyo",): 9})
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert (
        type(spark).getActiveSession().conf.get("spark.sql.session.timeZone")
        != "Asia/Tokyo"
    )


def test_semi_join_pushes_down_null_key_filter(spark):
    df = scratch.materialize(
        spark.range(3).select(F.nullif("id", F.lit(0)).alias("id"))
    )
    joined_df = lookup_join(df, spark.range(2), ["id"], "left_semi")
    assert "PushedFilters: [IsNotNull(id)]" in get_physical_plan(joined_df)


def test_single_row_batch_does_not_shuffle_existing_data(skewed, frame):
    existing_df = scratch.materialize(skewed)
    unseen_df = filter_unseen_rows(
        frame([(0, "late")], existing_df.schema), existing_df
    )
    plan_lines = get_physical_plan(unseen_df).splitlines()
    join_index, scan_index = (
        next(i for i, line in enumerate(plan_lines) if operator in line)
        for operator in ("BroadcastHashJoin", "FileScan")
    )
    assert join_index < scan_index
    assert not any("Exchange" in line for line in plan_lines[join_index:scan_index])
    assert unseen_df.collect() == [(0, "late")]
