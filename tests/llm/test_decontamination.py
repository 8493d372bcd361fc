"""Test benchmark decontamination against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter
from unittest import mock

import pytest

from tarnhouse.llm import decontamination, queries, simhash
from tarnhouse.llm.corpus import read_table
from tarnhouse.plans.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column_by_key,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import row_counts, get_physical_plan

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def extract_shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_window_scores(
    docs: list[tuple], items: list[tuple]
) -> dict[tuple, float]:
    item_shingles = {
        item_id: extract_shingles(extract_words(text)) for item_id, text in items
    }
    frequency = Counter(
        shingle for shingles in item_shingles.values() for shingle in shingles
    )
    scores = {}
    for item_id, item in items:
        weights = {
            shingle: math.log1p(len(items) / frequency[shingle])
            for shingle in item_shingles[item_id]
        }
        window_size = len(extract_words(item))
        for doc_id, text in docs:
            words = extract_words(text)
            windows = (
                extract_shingles(words[start : start + window_size])
                for start in range(len(words))
            )
            max_overlap = max(
                sum(weights.get(shingle, 0) for shingle in window) for window in windows
            )
            if max_overlap >= 0.8 * sum(weights.values()) - 1e-9:
                scores[doc_id, item_id] = max_overlap / sum(weights.values())
    return scores


def test_fingerprints_match_bitwise_majority_vote(frame, capsys):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(50)]
    windows = frame(
        [(hashes, start) for start in (0, 11, 45)], "hashes ARRAY<BIGINT>, start INT"
    )
    fingerprints = simhash.fingerprints(windows, decontamination.WIDTHS)
    rows = fingerprints.collect()
    # The JVM does not JIT-compile methods over 8000 bytes, and interpreting them is much slower.
    fingerprints.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
    assert len(rows) == 3 * len(decontamination.WIDTHS)
    for row in rows:
        width = decontamination.WIDTHS[row.table]
        votes = [
            sum(h >> bit & 1 for h in hashes[row.start :][:width]) for bit in range(64)
        ]
        assert row.fingerprint % 2**64 == sum(
            (2 * n > width) << bit for bit, n in enumerate(votes)
        )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_block_flip_masks_cover_hamming_radius(radius):
    rng = random.Random(radius)
    masks = set(simhash.block_flip_masks(radius))
    for _ in range(5000):
        difference = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(difference >> shift & 0xFFFF in masks for shift in range(0, 64, 16))


def test_finds_full_truncated_and_edited_copies_without_udfs(frame):
    rng = random.Random(2)
    items = list(
        enumerate(generate_text(rng, size) for size in (14, 15, 22, 31, 45, 59, 150))
    )
    passages = []
    for _, text in items:
        words = text.split()
        min_words = math.ceil(0.8 * (len(words) - 4)) + 4
        passages += [
            text,
            "!! ".join(words).upper(),
            " ".join(words[:min_words]),
            " ".join(words[-min_words:]),
        ]
        passages += [" ".join(words[: len(words) // 2]), " ".join(reversed(words))]
    passages += [
        replace_random_words(rng, items[-1][1], 3),
        replace_random_words(rng, items[-2][1], 1),
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(9))} {passage}" for passage in passages
    ]
    docs = [
        (doc_id, f"{text} {generate_text(rng, doc_id % 3)}")
        for doc_id, text in enumerate(texts)
    ]

    with mock.patch.object(
        decontamination, "materialize", wraps=materialize
    ) as materialize_spy:
        matches = decontamination.find_matches(
            frame(docs, DOCS_SCHEMA), frame(items * 2, ITEMS_SCHEMA)
        ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches}
    assert actual == pytest.approx(brute_force_window_scores(docs, items))
    assert len(actual) == 4 * len(items) + 2
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        get_physical_plan(materialize_spy.call_args.args[0]),
    )


def test_scores_for_mid_item_edits_match_brute_force(frame):
    # The benchmark items and their corrupted copies are synthetic.
    rng = random.Random(4)
    prompt = generate_text(rng, 12)
    repeated_phrase = generate_text(rng, 9)
    texts = [generate_text(rng, size) for size in range(40, 60)]
    texts += [f"{prompt} {generate_text(rng, 40)}" for _ in range(3)]
    texts += [
        f"{repeated_phrase} {generate_text(rng, 40)} {repeated_phrase} {repeated_phrase}"
    ]
    items, passages = list(enumerate(texts)), []
    for words in map(str.split, texts):
        middle = len(words) // 2
        for n_removed, n_added in [
            (2, 2),
            (3, 3),
            (4, 4),
            (5, 5),
            (0, 3),
            (3, 0),
            (4, 1),
        ]:
            phrase = [f"new{rng.randrange(10**9)}" for _ in range(n_added)]
            passages.append(words[:middle] + phrase + words[middle + n_removed :])
        passages.append(words[middle:] + words[:middle])
    docs = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(rng, rng.randrange(9)),
                    *passage,
                    generate_text(rng, doc_id % 3),
                ]
            ),
        )
        for doc_id, passage in enumerate(passages)
    ]
    matches = decontamination.find_matches(
        frame(docs, DOCS_SCHEMA), frame(items, ITEMS_SCHEMA)
    ).collect()
    actual = {(row.doc_id, row.item_id): row.similarity for row in matches}
    assert actual == pytest.approx(brute_force_window_scores(docs, items))
    assert len(docs) / 2 < len(actual) < len(docs)


def test_handles_edge_case_rows_when_benchmark_exceeds_broadcast_limit(
    frame, monkeypatch
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 20_000)
    items = [(None, "two words"), (1, "Lone"), (2, None), (3, "?!")]
    long_text = generate_text(random.Random(3), 100_000)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "words two"),
        (50, long_text),
        (7, "two"),
        (7, "two"),
    ]
    contaminated = [
        (None, "Two, words."),
        (7, "lone"),
        (7, "lone"),
        (51, f"{long_text} lone"),
    ]
    docs = with_conflicting_columns(frame(clean + contaminated, DOCS_SCHEMA))
    result = decontamination.drop_contaminated(docs, frame(items, ITEMS_SCHEMA))
    assert result.columns == docs.columns
    assert row_counts(result.select("doc_id", "text")) == Counter(clean)


def test_empty_tables(frame):
    flagged = decontamination.flag_contaminated(
        frame([(1, "a")], DOCS_SCHEMA), frame([], ITEMS_SCHEMA)
    )
    assert flagged.collect() == [(1, False, 0, 0.0)]
    assert (
        decontamination.find_matches(
            frame([], DOCS_SCHEMA), frame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def read_normalized_texts(table_name: str, key: str) -> dict[int, str]:
        texts = collect_column_by_key(
            read_table(spark, data_dir, table_name), "text", key
        )
        return {
            row_id: f" {' '.join(extract_words(text))} "
            for row_id, text in texts.items()
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    docs = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in docs.items()
    }
    assert (
        collect_column_by_key(
            queries.benchmark_contamination(spark, data_dir), "contaminated"
        )
        == expected
    )
    assert any(expected.values())
