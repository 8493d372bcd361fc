"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tarnhouse.llm import bpe, queries
from tarnhouse.llm.corpus import WORD_BPE_FILE, read_table, tokenizer_file
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_counts, get_physical_plan

BPE_EDGE_CASES = [
    "a" * 1001,
    "!" * 77,
    "abab" * 9,
    "it's 'LL don't 12,5",
    "x<|endoftext|>y <|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_for_arbitrary_characters(name):
    rng = random.Random(1)
    reference = Tokenizer.from_file(tokenizer_file(name))
    symbols = [*map(chr, range(0x400)), *"  ''stdaaa 　﻿Å한中📦", "<|startoftext|>"]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(8))) for _ in range(4000)]
    texts += (
        [f"a{symbol}{symbol}b {symbol}'s" for symbol in symbols]
        + BPE_EDGE_CASES
        + EDGE_CASE_TEXTS[1:]
    )
    vocabulary = bpe.Vocabulary(tokenizer_file(name))
    ids = pa.concat_arrays(list(vocabulary.encode(pa.array(texts))))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_round_trip_handles_edge_cases_and_preserves_columns(frame):
    path = tokenizer_file(WORD_BPE_FILE)
    reference = Tokenizer.from_file(path)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 200_000),
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        frame([(None, text) for text in texts], DOCS_SCHEMA), "N_TOKENS"
    )
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.token_ids) == (len(ids), ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert [
            row[name] for name in CONFLICTING_COLUMN_NAMES
        ] == CONFLICTING_COLUMN_NAMES
    assert bpe.encode(frame([], DOCS_SCHEMA), path).collect() == []


def test_decode_skips_null_and_unknown_ids(frame):
    ids = frame([(None,), ([],), ([None, -1, 10**6, 320],)], "token_ids ARRAY<INT>")
    decoded = bpe.decode(ids, tokenizer_file(WORD_BPE_FILE)).collect()
    assert [row.decoded for row in decoded] == ["", "", "a</w>"]


def test_round_trip_query_matches_reference_digests_without_shuffle(spark, data_dir):
    reference = Tokenizer.from_file(tokenizer_file(WORD_BPE_FILE))
    expected = Counter()
    for doc in read_table(spark, data_dir, "documents").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected[
            doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads)
        ] += 1
    result = queries.bpe_round_trip(spark, data_dir)
    assert row_counts(result) == expected
    assert "Exchange" not in get_physical_plan(result)


def test_building_large_pair_index_has_bounded_peak_memory():
    symbols = np.append(-1, np.tile([0, 1, 0, 1, -1], 400_000))
    merges = bpe.Merges(np.array([(0, 1, 2), (2, 2, 3)]))
    tracemalloc.start()
    try:
        index = bpe.PairIndex(symbols, merges)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 24 * len(symbols)
    assert index.merge_all().to_pylist() == [[3]] * 400_000
