"""Test toxicity scoring on held-out texts, using nonsense words as placeholder insults."""

import pickle
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tarnhouse.llm import queries, toxicity
from tarnhouse.llm.corpus import read_table
from tarnhouse.llm.kneser_ney import ClassModels
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_column_by_key,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ["Grolk!", "«snurv»", "wet blanket"]
HARMLESS = ["wet", "blanket", "blanket wet"]


def make_text_with_phrases(
    rng: random.Random, phrases: list[str], n_phrases: int = 3
) -> str:
    return " ".join(
        f"{generate_text(rng, 30)} {rng.choice(phrases)}" for _ in range(n_phrases)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, make_text_with_phrases(rng, HARMLESS if doc_id % 5 else INSULTS))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in docs]
    docs += [(None, "no id"), (900, None), (901, "unlabelled"), docs[0]]
    labels += [(None, 1), (900, 0), (901, None), (902, 1), labels[0]]
    return toxicity.fit(
        spark.createDataFrame(docs, DOCS_SCHEMA),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_conditional_probabilities_sum_to_one_for_both_classes(classifier):
    word_ids = np.arange(-1, len(classifier.models.words))
    for prev_word_id in [-1, *classifier.models.backoff_weights[0].argsort()[:20]]:
        probs = classifier.models.probabilities(
            np.full(len(word_ids), prev_word_id), word_ids
        )
        assert probs.min() > 0
        assert probs.sum(axis=1) == pytest.approx([1, 1])


def test_deserialized_model_looks_up_bigrams_without_building_lookup_table():
    ones = np.ones(500, np.int64)
    bigram_ids = np.random.default_rng(1).permutation(500**2)
    words = {"word": np.arange(500), "n0": ones, "n1": ones, "followers": 5000 * ones}
    bigrams = {
        "previous": bigram_ids // 500,
        "word": bigram_ids % 500,
        "n0": bigram_ids % 7,
        "n1": bigram_ids % 3,
    }
    models = pickle.loads(
        pickle.dumps(ClassModels.from_counts(pa.table(words), pa.table(bigrams)))
    )
    tracemalloc.start()
    try:
        probs = models.probabilities(np.zeros(2, np.int64), np.array([20, 21]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(bigram_ids)
    assert (probs[:, 0] > probs[:, 1]).all()


def test_detects_toxic_unigrams_and_toxic_bigram_of_harmless_words(frame, classifier):
    rng = random.Random(2)
    phrases = [(1, insult) for insult in INSULTS] + [(0, phrase) for phrase in HARMLESS]
    docs = [
        (label, make_text_with_phrases(rng, [phrase], n))
        for label, phrase in phrases
        for n in (3, 2000)
    ]
    rows = toxicity.score(frame(docs, "label INT, text STRING"), classifier).collect()
    assert [row.predicted for row in rows] == [row.label for row in rows]


def test_scores_edge_case_rows_as_non_toxic_and_preserves_columns(frame, classifier):
    docs = with_conflicting_columns(
        frame([(None, text) for text in EDGE_CASE_TEXTS * 2], DOCS_SCHEMA), "score"
    )
    rows = toxicity.score(docs, classifier).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS * 2
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in rows)
    assert [
        rows[0][name] for name in CONFLICTING_COLUMN_NAMES
    ] == CONFLICTING_COLUMN_NAMES
    assert toxicity.score(frame([], DOCS_SCHEMA), classifier).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_examples(frame, labels):
    docs = frame([(1, "some text"), (2, "other words")], DOCS_SCHEMA)
    scored = toxicity.score(docs, toxicity.fit(docs, frame(labels, LABELS_SCHEMA)))
    assert collect_column_by_key(scored, "predicted") == {1: 0, 2: 0}


@pytest.mark.parametrize("sample_per_class", [20, 100, 300])
def test_uninformative_text_score_matches_class_prior(frame, sample_per_class):
    docs = frame(
        [(doc_id, "the same words" + "." * doc_id) for doc_id in range(300)],
        DOCS_SCHEMA,
    )
    labels = frame(
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    scored = toxicity.score(docs, toxicity.fit(docs, labels, sample_per_class))
    assert scored.first().score == pytest.approx(0.1, abs=0.01)


def test_query_beats_majority_class_baseline_on_held_out_documents(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.01"))
    labels = collect_column_by_key(
        read_table(spark, larger_data_dir, "labels"), "toxic"
    )
    rows = queries.toxicity_scores(spark, larger_data_dir).collect()
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert len(rows) == read_table(spark, larger_data_dir, "documents").count()
    n_errors = sum(row.predicted != labels[row.doc_id] for row in eval_rows)
    assert n_errors < sum(labels[row.doc_id] for row in eval_rows)
