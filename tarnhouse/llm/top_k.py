"""Exact top-k inner product search using the threshold algorithm (Fagin et al., PODS 2001).

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task
processes one block-shard pair. It sorts the shard by every dimension and scans the sorted lists in
lockstep: descending for positive query components and ascending for negative ones. Every row
encountered is fully scored. The values at the current depth give an upper bound on the score of any
unseen row, and a query terminates once that bound can't beat its k-th result. The per-shard results
are then merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.words import sorted_distinct
from tarnhouse.plans.scratch import materialize
from tarnhouse.workers import ship_package

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_ROWS_PER_MATMUL = 1024
_BIGINT = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return up to k top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Ties go to the
    smaller `vec_id`, and a query never matches its own id. Rows with a null id, vector or component
    are dropped, and identical rows are deduplicated. Queries with the same id share one ranking.
    Shorter vectors are zero-padded, and scores are clamped to the BIGINT range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package(queries.sparkSession)
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    n_blocks = max(1, -(-queries.count() // block_rows))
    n_shards = max(1, -(-candidates.count() // shard_rows))

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_block_shard(block, shard, k)

    hits = (
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .groupBy("block", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(search_cogroup, "query_id BIGINT, vec_id BIGINT, score BIGINT")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ThresholdTopKSearch:
    """Top-k search of one query block against one shard, which must be sorted by ascending id."""

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        rows: np.ndarray,
        row_ids: np.ndarray,
    ) -> None:
        self._query_ids = query_ids
        self._row_ids = row_ids
        max_abs = [
            max(int(matrix.max()), -int(matrix.min()), 1) for matrix in (queries, rows)
        ]
        # Each hit is packed into one integer sort key: score * row count + reversed row index.
        self._no_hit = -(max_abs[0] * max_abs[1] * rows.shape[1] + 1) * len(rows)
        # Doubles multiply fastest and are exact up to 2**53; above that, fall back to Python ints.
        fits_native_types = -self._no_hit < min(2**63, 2**53 * len(rows))
        self._integer, matmul_dtype = (
            (np.int64, np.float64) if fits_native_types else (object, object)
        )
        self._ascending = np.argsort(rows, axis=0)
        self._queries = queries.astype(matmul_dtype)
        self._rows = rows.astype(matmul_dtype)
        self.rows_scored = 0

    def best(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and scores of each query's top k hits, unordered."""
        n_rows = len(self._rows)
        dimensions = np.arange(self._rows.shape[1])
        hits = np.full(
            (len(self._queries), min(k, n_rows)), self._no_hit, self._integer
        )
        seen = np.zeros(n_rows, bool)
        active = np.arange(len(self._queries))
        depth = 0
        while len(active):
            queries = self._queries[active]
            next_depth = 2 * depth + 1
            top_rows = self._ascending[::-1][
                depth:next_depth, (queries >= 0).any(axis=0)
            ]
            bottom_rows = self._ascending[depth:next_depth, (queries < 0).any(axis=0)]
            scanned_rows = sorted_distinct(np.append(top_rows, bottom_rows))
            new_rows = scanned_rows[~seen[scanned_rows]]
            seen[new_rows], depth = True, next_depth
            for start in range(0, len(new_rows), _ROWS_PER_MATMUL):
                chunk = new_rows[start : start + _ROWS_PER_MATMUL]
                hits[active] = self._improved(hits[active], active, chunk)
            if seen.all():
                break
            max_unseen = self._rows[self._ascending[-1 - depth], dimensions]
            min_unseen = self._rows[self._ascending[depth], dimensions]
            upper_bound = (
                np.maximum(queries, 0) @ max_unseen
                + np.minimum(queries, 0) @ min_unseen
            )
            # An unseen row with an equal score could still win the tie-break on id.
            active = active[hits[active].min(axis=1) // n_rows <= upper_bound]
        query_indices, hit_indices = np.nonzero(hits != self._no_hit)
        valid_hits = hits[query_indices, hit_indices]
        scores = np.clip(valid_hits // n_rows, _BIGINT.min, _BIGINT.max).astype(
            np.int64
        )
        return (
            self._query_ids[query_indices],
            self._row_ids[::-1][(valid_hits % n_rows).astype(int)],
            scores,
        )

    def _improved(
        self, hits: np.ndarray, query_indices: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        self.rows_scored += len(rows)
        scores = (self._queries[query_indices] @ self._rows[rows].T).astype(
            self._integer
        )
        new_hits = scores * len(self._rows) + (len(self._rows) - 1 - rows)
        new_hits[self._query_ids[query_indices, None] == self._row_ids[rows]] = (
            self._no_hit
        )
        return np.partition(np.hstack([hits, new_hits]), len(rows), axis=1)[
            :, len(rows) :
        ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return materialize(typed_df.filter(is_valid).distinct())


def _partition_and_replicate(
    vectors: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it for every partition of the other input."""
    partition_id = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_partitions)).cast(
        "int"
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    return vectors.withColumn(partition_col, partition_id).withColumn(
        replica_col, replica_id
    )


def _search_block_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _HITS_SCHEMA.empty_table()
    tables = block, shard.sort_by("vec_id")
    vector_lengths = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    n_dims = max(1, *(lengths.max() for lengths in vector_lengths))
    search_args = []
    for table, lengths in zip(tables, vector_lengths):
        matrix = np.zeros((len(lengths), n_dims), np.int64)
        matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        search_args += [matrix, table["vec_id"].to_numpy()]
    return pa.table(
        list(ThresholdTopKSearch(*search_args).best(k)), schema=_HITS_SCHEMA
    )
