"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm import near_duplicates, prefix_filter, queries, set_sketch
from tarnhouse.llm.components import connected_components
from tarnhouse.plans.scratch import ScratchSpace
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, row_counts, get_physical_plan


def brute_force_near_duplicates(
    docs: list[tuple], shingle_size: int, threshold_pct: int
) -> Counter:
    shingles = {
        doc_id: set_sketch.shingle_set((text or "").encode(), shingle_size)
        for doc_id, text in docs
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return Counter(
        (doc_id, len(shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in groups.items()
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_hashed_shingle_sets_match_exact_cardinality(size):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b",
        "a b c",
        "A b c a B c a",
        "É é",
        "a\x0bb\x0cc\rd",
        "",
    ]
    hashed = set_sketch.shingle_hashes(pa.array(texts), size)
    assert list(map(len, hashed)) == [
        len(set_sketch.shingle_set(t.encode(), size)) for t in texts
    ]
    assert set_sketch.shingle_set(b" A\tb ", 3) == {(b"a", b"b")}


def test_sketches_merge_and_estimate_jaccard_similarity():
    elements = (
        np.random.default_rng(1).integers(2**63, size=(200, 1000)).astype(np.uint64)
    )
    first, second, union, dissimilar = (
        set_sketch.sketch(list(elements[:, part]), 140)
        for part in (slice(0, 950), slice(100, 1000), slice(0, 1000), slice(600, 1000))
    )
    assert (set_sketch.merge(first, second) == union).all()
    estimate = set_sketch.JointEstimate(
        first, second, np.full(200, 950), np.full(200, 900)
    )
    assert estimate.similarity().mean() == pytest.approx(0.85, abs=0.01)
    assert estimate.similarity().std() < (first == second).mean(axis=1).std()
    assert estimate.may_reach(0.85).all()
    dissimilar_estimate = set_sketch.JointEstimate(
        first, dissimilar, np.full(200, 950), np.full(200, 950)
    )
    assert not dissimilar_estimate.may_reach(0.85).any()


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark, frame):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (500, 500),
    ]
    with ScratchSpace(spark) as scratch:
        roots = dict(
            connected_components(frame(edges, "a BIGINT, b BIGINT"), scratch).collect()
        )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)


def test_groups_match_brute_force_for_duplicates_edit_chains_and_shared_passage(frame):
    rng = random.Random(3)
    base = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(6):
        chain.append(replace_random_words(rng, chain[-1], 1))
    unique_words = [f"w{i}" for i in range(22)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "b a",
        *chain,
        *[base] * 50,
    ]
    texts += [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(80)]
    texts += [f"{passage} {generate_text(rng, rng.randint(2, 25))}" for _ in range(120)]
    # Sharing 17 of 20 shingles is exactly at the threshold; 16 of 20 is below it.
    texts += [
        " ".join(words) for words in (unique_words, unique_words[:19], unique_words[4:])
    ]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    groups = near_duplicates.group_near_duplicates(frame(docs, DOCS_SCHEMA), 3, 0.85)
    assert row_counts(groups) == brute_force_near_duplicates(docs, 3, 85)


def test_finds_matches_between_bucket_members_dissimilar_to_pivot(frame, monkeypatch):
    def assign_single_bucket(_, sets):
        pivot_id = sets.selectExpr("min(set_id)").first()[0]
        return sets.selectExpr(
            "0L AS bucket", "set_id", f"{pivot_id}L AS pivot", "99 AS n_members"
        )

    monkeypatch.setattr(
        near_duplicates._DuplicateSearch, "_bucket_members", assign_single_bucket
    )
    rng = random.Random(4)
    base_texts = [generate_text(rng, 100) for _ in range(4)]
    docs = list(
        enumerate(
            replace_random_words(rng, text, rng.randint(1, 2))
            for text in base_texts * 15
        )
    )
    assert row_counts(
        near_duplicates.group_near_duplicates(frame(docs, DOCS_SCHEMA))
    ) == brute_force_near_duplicates(docs, 5, 80)


def test_deduplication_keeps_exactly_one_row_per_group(frame):
    rng = random.Random(5)
    long_text = generate_text(rng, 100_000)
    short_text = generate_text(rng, 30)
    expected = [
        (1, long_text),
        (1, short_text),
        (None, "no id"),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicates = [
        (2, replace_random_words(rng, long_text, 50)),
        (None, short_text),
        (1, short_text),
        (8, None),
    ]
    docs = with_conflicting_columns(
        frame(duplicates + expected, DOCS_SCHEMA), "kept", "leader"
    )
    result = near_duplicates.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert row_counts(result.select("doc_id", "text")) == Counter(expected)


def test_groups_are_unchanged_when_keys_exceed_broadcast_limit(frame, monkeypatch):
    for attr_name in ("_ID_BYTES", "_KEY_BYTES"):
        monkeypatch.setattr(near_duplicates, attr_name, 2**40)
    rng = random.Random(6)
    base_texts = [generate_text(rng, 200) for _ in range(5)]
    docs = list(
        enumerate(
            [
                *base_texts,
                *base_texts[:2],
                *(replace_random_words(rng, text, 1) for text in base_texts[1:4]),
            ]
        )
    )
    groups = near_duplicates.group_near_duplicates(frame(docs * 2, DOCS_SCHEMA))
    assert row_counts(groups) == brute_force_near_duplicates(
        docs, 5, 80
    ) + brute_force_near_duplicates(docs, 5, 80)


def test_groups_are_unchanged_when_key_slots_collide(frame, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_KEY_BYTES", 2**40)
    monkeypatch.setattr(near_duplicates, "_KEY_SLOTS", 3)
    rng = random.Random(7)
    base_texts = [generate_text(rng, 200) for _ in range(12)]
    docs = list(
        enumerate(
            [
                *base_texts,
                *(replace_random_words(rng, text, 1) for text in base_texts[:3]),
            ]
        )
    )
    assert row_counts(
        near_duplicates.group_near_duplicates(frame(docs, DOCS_SCHEMA))
    ) == brute_force_near_duplicates(docs, 5, 80)


def test_lsh_bands_are_not_broadcast(spark, frame):
    with ScratchSpace(spark) as scratch:
        search = near_duplicates._DuplicateSearch(scratch, 3, Fraction(85, 100))
        texts = frame(
            [(1, "a b c"), (2, "A B C"), (3, "d e f")], "set_id BIGINT, text STRING"
        )
        members = search._bucket_members(scratch.keep(search.sketched(texts)))
        assert Counter(row.set_id for row in members.collect()) == Counter(
            [1, 2] * search.bands
        )
        assert "BroadcastExchange" not in get_physical_plan(members)


def test_bitmap_uses_one_bit_per_id(spark):
    bitmap = near_duplicates._build_bitmap(spark.range(2**33, 2**33 + 130), F.col("id"))
    assert dict(bitmap.collect()) == {2**27: -1, 2**27 + 1: -1, 2**27 + 2: 0b11}


def test_shingle_counts_are_collected_as_single_bytes(spark):
    words_expr = "transform(sequence(1, 10000), no -> concat(id DIV 2, '-', no))"
    sets = spark.range(120).selectExpr(
        "id AS set_id", "10000L AS n_shingles", f"array_join({words_expr}, ' ') AS text"
    )
    tracemalloc.start()
    try:
        prefix_index = prefix_filter.build_prefix_index(sets, 1, Fraction(9, 10))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * prefix_filter._MAX_COUNTERS
    assert prefix_index.count() == 120 * 1001


def test_empty_table_has_no_groups(frame):
    assert near_duplicates.group_near_duplicates(frame([], DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_GROUPS_SQL, data_dir)
