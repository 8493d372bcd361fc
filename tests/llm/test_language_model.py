"""Test the language model's token counts, probability normalization and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tarnhouse.llm import language_model, queries
from tarnhouse.llm.corpus import read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column_by_key,
    generate_text,
    with_conflicting_columns,
)

SYMBOLS = language_model.WIDTH**2


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def unigram_scores(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokenize(text)
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        pytest.approx(score, rel=1e-9),
    )


@pytest.fixture(scope="module")
def softmax():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(language_model._WEIGHT_ROWS, language_model.WIDTH))
    return language_model.Softmax(
        rng.uniform(1, 50, SYMBOLS), weights.astype(np.float32)
    )


def test_symbol_probabilities_sum_to_one_for_each_history(softmax):
    for history in (0, 77, (SYMBOLS + 1) ** 2 - 1):
        log_probs = softmax.log10_probabilities(history * SYMBOLS + np.arange(SYMBOLS))
        assert (10**log_probs).sum() == pytest.approx(1, rel=1e-4)


def test_log_likelihood_gradient_matches_finite_difference(softmax):
    trigrams = np.random.default_rng(2).integers(3 * SYMBOLS, size=300)
    gradient_buffer = np.zeros(2 * softmax.weights.size, np.float32)
    softmax.add_gradient(gradient_buffer, trigrams)
    gradient = np.subtract(*gradient_buffer.reshape(2, *softmax.weights.shape))
    log_prob_plus, log_prob_minus = (
        language_model.Softmax(softmax.symbol_counts, softmax.weights + step * gradient)
        .log10_probabilities(trigrams)
        .sum()
        for step in (1e-4, -1e-4)
    )
    assert (log_prob_plus - log_prob_minus) * math.log(10) / 2e-4 == pytest.approx(
        (gradient**2).sum(), rel=0.01
    )


def test_handles_edge_case_rows_oov_words_and_skip_gram_dependencies(frame):
    rng = random.Random(3)

    def generate_sentences(pairs: list[tuple[str, str]]) -> str:
        return " ".join(
            f"{a} {generate_text(rng, 1)} {b}" for a, b in rng.choices(pairs, k=40)
        )

    train_pairs = [("if", "then"), ("either", "or")]
    swapped_pairs = [("if", "or"), ("either", "then")]
    train_texts = (
        [generate_sentences(train_pairs) for _ in range(100)]
        + EDGE_CASE_TEXTS
        + ["x" * 99] * 50
    )
    model = language_model.fit(
        frame(list(enumerate(train_texts)), DOCS_SCHEMA), steps=3, lexicon_size=20
    )
    texts = [
        generate_sentences(train_pairs),
        generate_sentences(swapped_pairs),
        *EDGE_CASE_TEXTS,
        "X" * 99,
        generate_text(rng, 100_000),
    ]
    docs = with_conflicting_columns(
        frame([*enumerate(texts), *[(None, "if")] * 2], DOCS_SCHEMA), "score"
    )
    rows = language_model.score(docs, model).collect()

    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "if" if row.doc_id is None else texts[row.doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scores(
            text, counts
        )
        assert -math.inf < row.score < 0
    gain = {row.doc_id: row.score - row.base_score for row in rows}
    assert gain[0] > max(gain[1], 0) + 10


def test_fit_and_score_handle_empty_input(frame):
    model = language_model.fit(frame([], DOCS_SCHEMA), steps=1)
    (row,) = language_model.score(frame([(1, "a b")], DOCS_SCHEMA), model).collect()
    assert (model.n_tokens, row.n_tokens, row.n_known, row.base_score) == (0, 3, 0, 0)
    assert -math.inf < row.score < 0
    assert language_model.score(frame([], DOCS_SCHEMA), model).collect() == []


def test_query_returns_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    texts = collect_column_by_key(read_table(spark, data_dir, "documents"), "text")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        expected = unigram_scores(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == expected
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
