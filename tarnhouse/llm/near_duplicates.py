"""Near-duplicate detection using SetSketch LSH, verified against the full shingle sets.

1. Sketch every text. Texts with identical shingle sets collapse into a single graph node.
2. Bucket sets that match on a band of registers. Each set is compared with its bucket's pivot (the
   smallest set id), which resolves a near-duplicate group in a linear number of comparisons.
3. Run `prefix_filter` on buckets whose non-pivot members are not all connected yet, so that no
   edge between them is missed.

Each comparison starts with a maximum likelihood estimate of the similarity from the two sketches.
Texts are joined in only for pairs the estimate can't rule out, which are then verified exactly.

Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`; see
`set_sketch.shingle_set`. Null or blank texts never match. Ids may be null or duplicated: each row
is matched on its own text, and null ids sort last.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm import prefix_filter, set_sketch
from tarnhouse.llm.batches import Columns, slice_by_bytes, with_computed_columns
from tarnhouse.llm.columns import private_name, row_key, sanitize_text
from tarnhouse.llm.components import connected_components
from tarnhouse.plans.joins import broadcast_if_small, lookup_join, semi_join
from tarnhouse.plans.scratch import ScratchSpace, materialize

# Factor by which the pivot count grows on each pass over the prefix index.
_PIVOT_GROWTH = 8
# Conservative estimates of the broadcast size of a row key and of a block of 64 ids.
_KEY_BYTES = 128
_ID_BYTES = 64
# Size limit per broadcast. A search creates many, and Spark holds each until garbage collection.
_LIST_BYTES = 8 * 2**20
# Row keys that exceed this limit are hashed into a bitmap of this many bits, which always fits.
_KEY_SLOTS = 64 * _LIST_BYTES // _ID_BYTES


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each input row.

    `component_id` is the smallest id in the row's component; `kept` is true for rows with that id.
    """
    assignments = _assign_representatives(docs, shingle_words, threshold)
    return assignments.select(
        "row.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id and all columns.

    Only the keys of dropped or repeated rows are joined. As long as they fit in a broadcast, no
    other text is shuffled.
    """
    key_col = private_name("row")
    is_representative = F.bool_or(F.col("row") == F.col("leader")).alias("leads")
    assignments = _assign_representatives(docs, shingle_words, threshold)
    key_stats = assignments.groupBy("row").agg(
        is_representative, F.count("*").alias("copies")
    )
    duplicates = materialize(key_stats.filter("copies > 1 OR NOT leads"))

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(
            keys_df.select("row").toDF(key_col), keys_df.count() * _KEY_BYTES
        )
        return docs.join(keys, row_key() == F.col(key_col), how)

    unique_docs = join_docs(duplicates, "left_anti")
    repeated_keys = duplicates.filter("leads")
    if repeated_keys.isEmpty():
        return unique_docs
    deduped = (
        join_docs(repeated_keys, "left_semi")
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduped.drop(key_col))


def _assign_representatives(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return (row, n_shingles, leader) per input row; `leader` is its group's smallest row key."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = docs.select(row_key().alias("row"), sanitize_text().alias("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        search = _DuplicateSearch(scratch, shingle_words, Fraction(str(threshold)))
        sketches = scratch.keep(search.sketched(texts))
        sets = scratch.keep(_deduplicate_sets(sketches))
        grouped = scratch.keep(
            _with_group(
                sets.select("set_id", "digest", "row"), search.roots(sets, texts)
            )
        )
        representatives = grouped.groupBy("group").agg(F.min("row").alias("leader"))
        digest_lookup = lookup_join(grouped, representatives, ["group"]).select(
            "digest", "leader"
        )
        rows = lookup_join(sketches.drop("registers"), digest_lookup, ["digest"])
        representative = F.coalesce("leader", "row").alias("leader")
        return materialize(rows.select("row", "n_shingles", representative))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set. `set_id` is stable only once materialized."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("row").alias("row"),
            F.any_value("registers").alias("registers"),
            (F.count("*") > 1).alias("has_copies"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("group", F.coalesce("root", "set_id")).drop("root")


def _build_bitmap(rows: DataFrame, key: Column) -> DataFrame:
    """Encode the values of `key` as a (block, bits) bitmap with 64 consecutive values per block."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    return rows.groupBy(F.shiftright(key, 6).alias("block")).agg(
        F.bit_or(bit).alias("bits")
    )


def _filter_pairs(
    pairs: DataFrame,
    features: DataFrame,
    predicate: Callable[[pa.StructArray], Iterator[Columns]],
) -> DataFrame:
    """Return the (pivot, set_id) pairs where the `features` of both sets satisfy `predicate`."""
    # Near-duplicates compress so well that Spark would underestimate this table and broadcast it.
    lookup = features.select("set_id", F.struct(*features.drop("set_id").columns)).hint(
        "merge"
    )
    # Join the pivot's features last to avoid shuffling them once per member.
    joined = pairs.join(lookup.toDF("set_id", "of_member"), "set_id").join(
        lookup.toDF("pivot", "of_pivot"), "pivot"
    )
    evaluated = with_computed_columns(
        joined, F.struct("of_pivot", "of_member"), "passes BOOLEAN", predicate
    )
    return evaluated.filter("passes").select("pivot", "set_id")


@dataclass(frozen=True)
class _DuplicateSearch:
    scratch: ScratchSpace
    shingle_words: int
    threshold: Fraction

    @property
    def bands(self) -> int:
        return set_sketch.required_bands(float(self.threshold))

    def sketched(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        n_registers = self.bands * set_sketch.BAND_REGISTERS

        def compute_sketches(batch: pa.Array) -> Iterator[Columns]:
            for chunk in slice_by_bytes(batch):
                sets = set_sketch.shingle_hashes(chunk, shingle_words)
                registers = [
                    row.tobytes() for row in set_sketch.sketch(sets, n_registers)
                ]
                yield list(map(len, sets)), list(
                    map(xxhash.xxh3_128_digest, sets)
                ), registers

        schema = "n_shingles BIGINT, digest BINARY, registers BINARY"
        return with_computed_columns(
            texts, F.col("text"), schema, compute_sketches
        ).drop("text")

    def roots(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (node, root) for each set connected, directly or transitively, to a smaller id."""
        persist = self.scratch.keep
        members = persist(self._bucket_members(sets))
        candidates = self._among(sets, members)
        texts = self._one_text_each(candidates, texts)

        non_pivots = members.filter("set_id != pivot")
        edges = self._confirmed(non_pivots.select("pivot", "set_id"), candidates, texts)
        roots = connected_components(edges, self.scratch)

        non_pivots = persist(_with_group(non_pivots.filter("n_members > 2"), roots))
        buckets = non_pivots.groupBy("bucket").agg(
            (F.min("group") < F.max("group")).alias("is_mixed")
        )
        unresolved_members = semi_join(
            non_pivots, buckets.filter("is_mixed").select("bucket")
        )
        unresolved_texts = self._among(texts, unresolved_members)
        if unresolved_texts.isEmpty():
            return roots

        entries = prefix_filter.build_prefix_index(
            unresolved_texts, self.shingle_words, self.threshold
        )
        n_pivots = 1
        while True:
            n_pivots *= _PIVOT_GROWTH
            entries = persist(
                prefix_filter.select_candidate_entries(
                    persist(_with_group(entries, roots)), n_pivots
                )
            )
            if entries.isEmpty():
                return roots
            edges = persist(
                self._confirmed(
                    prefix_filter.generate_pivot_pairs(entries),
                    candidates,
                    unresolved_texts,
                )
            )
            if not edges.isEmpty():
                roots = connected_components(roots.union(edges), self.scratch)
            entries = entries.filter("NOT is_pivot").drop("group", "is_pivot")

    def _among(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Materialize and return the rows whose `set_id` is in `keys_df`."""
        return self.scratch.keep(self._matching(rows, keys_df, F.col("set_id")))

    def _matching(self, rows: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
        """Semi-join `rows` to `keys_df` on `key` via a bitmap, shuffling only if it is large."""
        bitmap = self.scratch.keep(_build_bitmap(keys_df, key))
        can_broadcast = bitmap.count() * _ID_BYTES <= _LIST_BYTES
        is_bit_set = F.bit_get("bits", key.bitwiseAND(63).cast("int")) == 1
        condition = (F.shiftright(key, 6) == F.col("block")) & is_bit_set
        return rows.join(
            bitmap.hint("broadcast" if can_broadcast else "merge"),
            condition,
            "left_semi",
        )

    def _one_text_each(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return one (set_id, n_shingles, text) per set. Only `has_copies` sets need deduping."""
        keys = sets.select("row", "set_id", "n_shingles", "has_copies")
        if keys.count() * _KEY_BYTES <= _LIST_BYTES:
            matched = texts.join(F.broadcast(keys), "row")
        else:
            slot = F.pmod(F.xxhash64("row"), F.lit(_KEY_SLOTS))
            matched = self._matching(texts, keys, slot).join(keys.hint("merge"), "row")
        matched = self.scratch.keep(matched.drop("row"))
        deduped = self.scratch.keep(
            matched.filter("has_copies").dropDuplicates(["set_id"])
        )
        return matched.filter("NOT has_copies").union(deduped).drop("has_copies")

    def _bucket_members(self, sets: DataFrame) -> DataFrame:
        """Return (bucket, set_id, pivot, n_members) for LSH buckets with more than one set."""
        band_bytes = set_sketch.BAND_REGISTERS * set_sketch.REGISTER.itemsize
        band_start = F.explode(
            F.sequence(F.lit(1), F.lit(self.bands * band_bytes), F.lit(band_bytes))
        )
        band_registers = F.substring(F.col("registers"), F.col("start"), band_bytes)
        banded = sets.withColumn("start", band_start).select(
            F.xxhash64("start", band_registers).alias("bucket"), "set_id"
        )
        buckets = banded.groupBy("bucket").agg(
            F.min("set_id").alias("pivot"), F.count("*").alias("n_members")
        )
        shared_buckets = buckets.filter("n_members > 1")
        # Spark estimates `banded` at one row per set, not per band, and would broadcast all of it.
        return lookup_join(banded.hint("merge"), shared_buckets, ["bucket"], "inner")

    def _confirmed(
        self, pairs: DataFrame, sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the (pivot, set_id) pairs whose Jaccard similarity meets the threshold."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def check_estimated_similarity(batch: pa.StructArray) -> Iterator[Columns]:
            sides = batch.flatten()
            registers = [
                np.frombuffer(
                    b"".join(side.field("registers").to_pylist()), set_sketch.REGISTER
                )
                for side in sides
            ]
            estimate = set_sketch.JointEstimate(
                *(flat.reshape(len(batch), -1) for flat in registers),
                *(side.field("n_shingles").to_numpy() for side in sides),
            )
            yield [estimate.may_reach(float(threshold))]

        def check_exact_similarity(batch: pa.StructArray) -> Iterator[Columns]:
            get_shingles = lru_cache(maxsize=4)(
                lambda text: set_sketch.shingle_set(text, shingle_words)
            )

            def meets_threshold(pivot: pa.Scalar, member: pa.Scalar) -> bool:
                left = get_shingles(pivot.as_py())
                right = get_shingles(member.as_py())
                overlap = len(left & right)
                return overlap >= threshold * (len(left) + len(right) - overlap)

            sides = (side.field("text").cast(pa.binary()) for side in batch.flatten())
            yield [list(map(meets_threshold, *sides))]

        sketches = sets.select("set_id", "n_shingles", "registers")
        candidates = self.scratch.keep(
            _filter_pairs(pairs.distinct(), sketches, check_estimated_similarity)
        )
        candidate_ids = candidates.select(
            F.explode(F.array("pivot", "set_id")).alias("set_id")
        )
        candidate_texts = self._matching(
            texts.select("set_id", "text"), candidate_ids, F.col("set_id")
        )
        return _filter_pairs(candidates, candidate_texts, check_exact_similarity)
