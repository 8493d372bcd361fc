"""Test token counts against a reference that segments each pre-token independently."""

import math
import random

import pyarrow as pa
import pytest
from tokenizers import models

from tarnhouse.llm import queries, token_counts
from tarnhouse.llm.corpus import SENTENCEPIECE_MODEL_FILE, read_table, tokenizer_file
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column_by_key,
    with_conflicting_columns,
)

# Use integer-valued scores so that many segmentations tie exactly.
PIECES = {
    "▁": -1.0,
    "a": -1.0,
    "b": -2.0,
    "ab": -3.0,
    "▁a": -2.0,
    "bab": -4.0,
    "cé": -9.0,
}


def reference_segmentation_stats(
    text: str | None, pieces: dict[str, float]
) -> tuple[int, int, float]:
    words = text.split(" ") if text else []
    fallback_score = min(pieces.values()) - 10
    n_tokens = log_probability = 0
    for word in (f"▁{word}" for word in words):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            candidates = [
                (
                    best[-1][0] + fallback_score,
                    best[-1][1] - len(word[end - 1].encode()),
                )
            ]
            for start in range(max(0, end - 20), end):
                score = pieces.get(word[start:end], -math.inf)
                candidates.append((best[start][0] + score, best[start][1] - 1))
            best.append(max(candidates))
        log_probability = log_probability + best[-1][0]
        n_tokens = n_tokens - best[-1][1]
    return len(words), n_tokens, log_probability


def test_trie_shares_nodes_for_common_prefixes():
    assert (
        len(token_counts.PrefixTrie(pa.array(["ab", "aba", "abb", "b", "ba"]))) == 1 + 6
    )


def test_handles_ties_unknown_characters_and_edge_case_rows(frame):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aabbcé📦 ", k=rng.randrange(30))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 20_000, "bab ab " * 20_000]
    docs = with_conflicting_columns(
        frame([(None, text) for text in texts], DOCS_SCHEMA), "n_tokens"
    )
    rows = token_counts.count_tokens(docs, PIECES).collect()
    assert [(row.n_pre_tokens, row.n_tokens, row.log_probability) for row in rows] == [
        reference_segmentation_stats(text, PIECES) for text in texts
    ]
    assert [
        rows[0][name] for name in CONFLICTING_COLUMN_NAMES
    ] == CONFLICTING_COLUMN_NAMES
    assert token_counts.count_tokens(frame([], DOCS_SCHEMA), PIECES).collect() == []


def test_query_counts_match_tokenizers_unigram_model(spark, data_dir):
    pieces = token_counts.read_pieces(tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    reference_model = models.Unigram([*special_tokens, *pieces.items()], 0, True)
    texts = collect_column_by_key(read_table(spark, data_dir, "documents"), "text")
    assert collect_column_by_key(
        queries.unigram_token_counts(spark, data_dir), "n_tokens"
    ) == {
        doc_id: sum(
            len(reference_model.tokenize(f"▁{word}")) for word in text.split(" ")
        )
        for doc_id, text in texts.items()
    }
