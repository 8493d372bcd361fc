"""Lossless candidate generation for skewed LSH buckets, without an all-pairs comparison.

A bucket is skewed when many dissimilar documents share a passage. With shingles sorted by ascending
frequency, two similar sets must overlap within a short prefix (prefix and positional filtering,
Xiao et al., WWW 2008). Shingles from a shared passage sort last, so they generate no candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    Columns,
    slice_by_bytes,
    sum_vectors,
    with_computed_columns,
)
from tarnhouse.llm.memory import broadcast_model
from tarnhouse.llm.set_sketch import shingle_hashes
from tarnhouse.plans.joins import lookup_join

# Maximum number of hashed counters for shingle frequencies. Collisions only overestimate a count:
# they can lengthen the posting lists, but never drop a pair.
_MAX_COUNTERS = 2**23


def build_prefix_index(
    sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Build index entries (shingle, set_id, n_shingles, reach) from (set_id, n_shingles, text).

    `reach` is the maximum size of a set that can still meet `threshold` with this one if they share
    no earlier shingle. Shingles known to occur in only one set are not indexed.
    """
    n_counters = min(8 * (sets.agg(F.sum("n_shingles")).first()[0] or 1), _MAX_COUNTERS)

    def count_shingles(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in slice_by_bytes(batch["text"]):
            indices = np.concatenate(shingle_hashes(texts, shingle_words)) % n_counters
            np.add.at(counts, indices.astype(np.intp), np.float32(1))

    quantized_counts = sum_vectors(
        sets.select("text"), n_counters, count_shingles, np.float32, _quantize_counts
    )
    broadcast_counts = broadcast_model(sets, quantized_counts)
    numerator, denominator = threshold.as_integer_ratio()

    def compute_prefix(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(hashes)
        frequencies = broadcast_counts.value[hashes % n_counters]
        prefix_idx = np.argsort(frequencies, kind="stable")[
            : size * (denominator - numerator) // denominator + 1
        ]
        max_match_size = (size - np.arange(len(prefix_idx))) * (
            numerator + denominator
        ) // numerator - size
        is_repeated = frequencies[prefix_idx] > 0
        return (
            hashes[prefix_idx][is_repeated].view(np.int64),
            max_match_size[is_repeated],
        )

    def compute_batch_prefixes(batch: pa.Array) -> Iterator[Columns]:
        for texts in slice_by_bytes(batch):
            yield list(zip(*map(compute_prefix, shingle_hashes(texts, shingle_words))))

    schema = "shingle ARRAY<BIGINT>, reach ARRAY<BIGINT>"
    prefixes = with_computed_columns(
        sets, F.col("text"), schema, compute_batch_prefixes
    )
    return prefixes.select(
        "set_id", "n_shingles", F.inline(F.arrays_zip("shingle", "reach"))
    )


def select_candidate_entries(entries: DataFrame, pivots_per_list: int) -> DataFrame:
    """Keep the entries that could still connect two `group` values, and add an `is_pivot` flag.

    Every such edge has an endpoint outside the posting list's largest group, so pivots are sampled
    from outside it, and members of a large group are never compared with each other. The entry with
    the most slack (`reach - n_shingles`) is also a pivot, as it is the most likely to match others.
    """
    slack_key = F.struct((F.col("reach") - F.col("n_shingles")).alias("room"), "set_id")
    group_stats = entries.groupBy("shingle", "group").agg(
        F.count("*").alias("n"),
        F.min("n_shingles").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(slack_key).alias("roomiest"),
    )
    shingle_stats = group_stats.groupBy("shingle").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest_group"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("roomiest")["set_id"].alias("roomiest"),
    )
    sample_hash = F.pmod(
        F.xxhash64("set_id", F.lit(pivots_per_list)), F.col("outsiders")
    )
    is_sampled = (F.col("group") != F.col("largest_group")) & (
        sample_hash < pivots_per_list
    )
    # Force a sort-merge join: entries are far larger in a hash table than their file size suggests.
    return (
        lookup_join(
            entries.hint("merge"),
            shingle_stats.filter("outsiders > 0"),
            ["shingle"],
            "inner",
        )
        .filter("least_size <= reach AND n_shingles <= most_reach")
        .select(
            *entries.columns,
            (is_sampled | F.expr("set_id = roomiest")).alias("is_pivot")
        )
    )


def generate_pivot_pairs(entries: DataFrame) -> DataFrame:
    """Return candidate (pivot, set_id) pairs from different groups within each posting list."""
    pivots = entries.filter("is_pivot").selectExpr(
        "shingle",
        "set_id AS pivot",
        "`group` AS pivot_group",
        "n_shingles AS pivot_size",
        "reach AS pivot_reach",
    )
    return (
        entries.join(pivots.hint("merge"), "shingle")
        .filter(
            "`group` != pivot_group AND pivot_size <= reach AND n_shingles <= pivot_reach"
        )
        .filter("NOT is_pivot OR pivot < set_id")
        .select("pivot", "set_id")
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to one byte on a log scale, where only counts of at most 1 map to 0."""
    return np.ceil(8 * np.log2(np.maximum(counts, 1))).clip(max=255).astype(np.uint8)
