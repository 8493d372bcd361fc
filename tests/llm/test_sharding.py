"""Test sharding against a reference implementation that splits buckets sequentially."""

import random
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tarnhouse.llm import queries, sharding
from tarnhouse.llm.corpus import read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column_by_key,
    with_conflicting_columns,
)
from tests.support import row_counts


def assign_shards_sequentially(
    rows: list, max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if sum(row.n_bytes for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"s{prefix}" for row in rows}
    shards = {}
    for bit in (0, 1):
        bucket_rows = [row for row in rows if row.hash >> (63 - len(prefix)) & 1 == bit]
        shards |= assign_shards_sequentially(bucket_rows, max_bytes, f"{prefix}{bit}")
    return shards


def test_only_oversized_buckets_are_split(frame):
    rng = random.Random(1)
    docs = [
        (doc_id, "é" * rng.choice([1, 5, 20, 20, 400, 700])) for doc_id in range(120)
    ]
    sharded_df = sharding.assign_shards(frame(docs, DOCS_SCHEMA), max_bytes=1000)
    rows = sharded_df.withColumn("hash", F.xxhash64("doc_id")).collect()
    assert {row.doc_id: row.shard for row in rows} == assign_shards_sequentially(
        rows, 1000
    )
    assert len(rows) == len(docs)
    for row in rows:
        assert row.shard_depth == len(row.shard) - 1
        assert row.shard_bytes == sum(
            len(r.text.encode()) for r in rows if r.shard == row.shard
        )


def test_hot_key_uses_overflow_shards_and_rows_are_written_once(frame, tmp_path):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "x" * 30)] * 100,
        *[(None, "y" * 30)] * 5,
    ]
    docs_df = with_conflicting_columns(frame(docs, DOCS_SCHEMA), "shard", "bytes")
    output_dir = tmp_path / "shards"
    written_df = sharding.write_shards(docs_df, str(output_dir), max_bytes=500)
    assert row_counts(written_df.select("doc_id", "text", "bytes")) == Counter(
        (*doc, "bytes") for doc in docs
    )
    shard_sizes = dict(written_df.groupBy("shard").sum("n_bytes").collect())
    assert max(shard_sizes.values()) <= 500
    files_per_shard = Counter(file.parent.name for file in output_dir.rglob("part-*"))
    assert files_per_shard == Counter(f"shard={name}" for name in shard_sizes)
    assert len(row_counts(written_df.filter("doc_id IS NULL").select("shard"))) == 1
    with pytest.raises(AnalysisException, match="already exists"):
        sharding.write_shards(frame([], DOCS_SCHEMA), str(output_dir))


def test_tasks_write_at_most_twice_max_bytes_under_key_skew(spark, tmp_path):
    docs = spark.range(3000).selectExpr(
        "least(id, 2000) AS doc_id", "repeat('x', 10) AS text"
    )
    written_df = sharding.write_shards(docs, str(tmp_path / "shards"), max_bytes=1000)
    task_id = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    bytes_per_task = dict(written_df.groupBy(task_id).sum("n_bytes").collect())
    assert sum(bytes_per_task.values()) == 30_000
    assert max(bytes_per_task.values()) <= 2000


def test_empty_table_has_no_shards(frame, tmp_path):
    assert (
        sharding.write_shards(
            frame([], DOCS_SCHEMA), str(tmp_path / "shards")
        ).collect()
        == []
    )


def test_query_writes_all_documents(spark, data_dir):
    texts = collect_column_by_key(read_table(spark, data_dir, "documents"), "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = Counter(
        (doc_id, size, "s", 0, sum(sizes.values())) for doc_id, size in sizes.items()
    )
    assert row_counts(queries.document_shards(spark, data_dir)) == expected
