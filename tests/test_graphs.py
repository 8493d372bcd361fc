"""Tests for lineage and hierarchies against brute force, deep enough to expose depth limits."""

import random
from collections import Counter
from functools import cache

import pytest

from tarnhouse.operators.hierarchy import roll_up
from tarnhouse.operators.lineage import compute_rebuild_waves, flag_stale_tables
from tarnhouse.sources.datasets import SCHEMAS
from tests.support import timestamp_at, row_counts

TABLES_SCHEMA = "table_id BIGINT, loaded_at TIMESTAMP_NTZ"


def find_upstream_tables(start: int, sources: dict[int, set[int]]) -> set[int]:
    visited, frontier = set(), set(sources[start])
    while frontier:
        visited |= frontier
        frontier = {source for node in frontier for source in sources[node]} - visited
    return visited


@pytest.mark.parametrize("seed", range(3))
def test_lineage_matches_brute_force(frame, seed):
    rng, nodes = random.Random(seed), range(120)
    loaded_at = {
        node: rng.choice([None, timestamp_at(rng.uniform(-1e6, 1e3))]) for node in nodes
    }
    edges = [
        (n, n - rng.randint(1, 25))
        for n in nodes
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    edges += [(rng.randrange(60, 120), rng.randrange(60, 120)) for _ in range(15)]
    edges += [(100, 101), (101, 102), (102, 100)]
    sources = {n: {s for t, s in edges if t == n != s and s in nodes} for n in nodes}
    upstream = {node: find_upstream_tables(node, sources) for node in nodes}

    @cache
    def get_wave(node: int) -> int | None:
        if any(ancestor in upstream[ancestor] for ancestor in upstream[node]):
            return None
        return max((get_wave(source) + 1 for source in sources[node]), default=0)

    def get_staleness(node: int) -> tuple:
        latest_upstream = max(
            filter(None, map(loaded_at.get, upstream[node])), default=None
        )
        return (
            node,
            latest_upstream,
            bool(
                latest_upstream
                and (not loaded_at[node] or loaded_at[node] < latest_upstream)
            ),
        )

    inputs = frame(loaded_at.items(), TABLES_SCHEMA), frame(
        edges, SCHEMAS["table_links"]
    )
    expected_waves = [
        (node, len(sources[node]), get_wave(node), get_wave(node) is None)
        for node in nodes
    ]
    assert row_counts(compute_rebuild_waves(*inputs)) == Counter(expected_waves)
    assert row_counts(flag_stale_tables(*inputs)) == Counter(map(get_staleness, nodes))


def test_lineage_handles_chain_of_1000_tables(frame):
    tables_df = frame([(i, timestamp_at(-i)) for i in range(1000)], TABLES_SCHEMA)
    edges_df = frame([(i, i - 1) for i in range(1000)], SCHEMAS["table_links"])
    assert (
        compute_rebuild_waves(tables_df, edges_df).filter("wave = table_id").count()
        == 1000
    )
    staleness_df = flag_stale_tables(tables_df, edges_df).select(
        "newest_upstream_at", "is_stale"
    )
    assert row_counts(staleness_df) == Counter(
        {(timestamp_at(0), True): 999, (None, False): 1}
    )


def test_roll_up_matches_brute_force_on_deep_hierarchy_with_cycles(frame):
    rng = random.Random(5)
    parents = {i: i - rng.choice([1, 1, 1, 2, 5]) for i in range(600)}
    parents |= {300: None, 500: 520, 590: 590}
    counts = Counter(rng.choice([None, *range(-5, 600)]) for _ in range(2000))

    def get_path_to_root(node: int) -> list[int]:
        path = [node]
        while parents[path[-1]] in parents:
            path.append(parents[path[-1]])
            if len(path) > len(parents):
                return []
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    totals = Counter()
    for node, path in paths.items():
        totals.update(dict.fromkeys(path, counts[node]))
    expected = [
        (
            (n, root_path[-1], len(root_path) - 1, counts[n], totals[n])
            if root_path
            else (n, None, None, counts[n], None)
        )
        for n, root_path in paths.items()
    ]
    facts_df = frame([(node,) for node in counts.elements()], "node INT")
    result_df = roll_up(
        facts_df, frame(parents.items(), "node INT, parent INT"), "node", "parent"
    )
    assert row_counts(result_df) == Counter(expected)
    assert max(map(len, paths.values())) > 100
