"""Toxicity scoring with two class-conditional Kneser-Ney language models.

One model is trained on toxic texts and the other on non-toxic texts; see `kneser_ney`. A text's
margin is its per-word log-likelihood ratio of toxic to non-toxic. A logistic regression fitted to
the margins of the labelled texts calibrates the margin to a score between 0 and 1.

Texts are tokenized into lowercased runs of letters and digits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    Columns,
    map_batches,
    slice_by_bytes,
    with_computed_columns,
)
from tarnhouse.llm.columns import sanitize_text
from tarnhouse.llm.counting import most_frequent
from tarnhouse.llm.kneser_ney import SUFFIX_BITS, START, ClassModels
from tarnhouse.llm.memory import broadcast_model
from tarnhouse.llm.words import (
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    offsets_to_segment_ids,
    segment_sums,
)
from tarnhouse.plans.joins import broadcast_if_small, semi_join
from tarnhouse.plans.scratch import ScratchSpace

# Pseudocount added to the word count when normalizing margins, so a single word has less influence.
_PRIOR_WORDS = 20
_STEM_LENGTH = 5
_NEWTON_STEPS = 50
_SLICE_BYTES = 2**19
# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
# Estimated upper bound on the broadcast size of one label row.
_LABEL_BYTES = 48


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier: score = logistic(slope * margin + intercept)."""

    models: ClassModels
    slope: float = 0.0
    intercept: float = 0.0


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 8000,
    max_ngrams: int = 10**6,
) -> Classifier:
    """Train a classifier on `docs` (doc_id, text) and `labels` (doc_id, toxic).

    Uses the full text of up to `sample_per_class` documents per class, and keeps the most frequent
    words and bigrams, up to `max_ngrams` of each. Null labels are ignored, documents with both
    labels are treated as toxic, and identical texts are deduplicated. If either class has no
    examples, every text gets the same score. The logistic regression weights each text by its
    class's inverse sampling rate, so scores reflect the toxic rate across all labels.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        valid_labels = scratch.keep(_get_valid_labels(docs, labels))
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        sample = scratch.keep(_sample_per_class(docs, valid_labels, sample_per_class))
        bigrams = scratch.keep(_count_bigrams(sample))
        words = scratch.keep(_count_word_contexts(bigrams))
        top_ngrams = most_frequent(words, max_ngrams), most_frequent(
            bigrams.filter("n > 1"), max_ngrams
        )
        models = ClassModels.from_counts(*(df.toArrow() for df in top_ngrams))
        scored_sample = (
            score(sample, Classifier(models)).select("margin", "toxic").toArrow()
        )
    margins, sample_labels = (column.to_numpy() for column in scored_sample.columns)
    non_toxic_weight, toxic_weight = (
        max(class_counts.get(label, 0) / sample_per_class, 1) for label in (0, 1)
    )
    weights = np.where(sample_labels == 1, toxic_weight, non_toxic_weight)
    return Classifier(
        models, *_fit_logistic_regression(margins, sample_labels, weights)
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add margin, score (0 to 1) and predicted (1 if score >= 0.5) based on the full `text`.

    Null texts and texts with no words have a margin of 0. All rows are preserved, including
    duplicates, and existing columns with the same name as an output column are overwritten.
    """
    broadcast_classifier = broadcast_model(docs, classifier)

    def score_batch(batch: pa.Array) -> Iterator[Columns]:
        model = broadcast_classifier.value
        for texts in slice_by_bytes(batch, _SLICE_BYTES):
            hashes, prev_codes, word_codes, offsets = _extract_bigrams(texts)
            vocab_indices = model.models.places(hashes)
            p_non_toxic, p_toxic = model.models.probabilities(
                vocab_indices[prev_codes], vocab_indices[word_codes]
            )
            log_ratios = segment_sums(np.log(p_toxic / p_non_toxic), offsets)
            margins = log_ratios / (np.diff(offsets) + _PRIOR_WORDS)
            scores = _sigmoid(model.slope * margins + model.intercept)
            yield margins, scores, (scores >= 0.5).astype(np.int32)

    return with_computed_columns(
        docs, sanitize_text(), "margin DOUBLE, score DOUBLE, predicted INT", score_batch
    )


def _extract_bigrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, previous- and current-word indices into them, and per-text offsets."""
    normalized = [
        text.translate(_BYTE_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    chunks = TokenizedTexts.split(pa.array(normalized, pa.binary()).view(pa.string()))
    # Only the few chunks containing non-ASCII punctuation need the regex.
    lowercased = pc.utf8_lower(chunks.distinct)
    needs_regex = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(needs_regex), r"[^\pL\pM\pN]+", " "
    )
    tokens = TokenizedTexts.split(
        pc.replace_with_mask(lowercased, needs_regex, cleaned)
    )
    codes_per_text = chunks.expand(
        pa.ListArray.from_arrays(tokens.offsets, tokens.codes)
    )
    word_codes = codes_per_text.values.to_numpy()
    offsets = codes_per_text.offsets.to_numpy()
    prev_codes = np.append(-1, word_codes)
    prev_codes[offsets] = -1
    stem_hashes = hash_strings(
        pc.utf8_slice_codeunits(tokens.distinct, 0, _STEM_LENGTH)
    )
    hashes = stem_hashes << SUFFIX_BITS | hash_strings(tokens.distinct) >> (
        64 - SUFFIX_BITS
    )
    return np.append(hashes, START), prev_codes[:-1], word_codes, offsets


def _get_valid_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return semi_join(valid_labels, docs.select("doc_id"))


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    non_toxic, toxic = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(
        non_toxic.union(toxic), 2 * max_per_class * _LABEL_BYTES
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated_docs = texts.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Count each bigram once per text, so repeated lines within a text don't inflate the counts."""

    def extract_distinct_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            for label in (0, 1):
                for texts in slice_by_bytes(
                    batch["text"].filter(pc.equal(batch["toxic"], label))
                ):
                    hashes, *bigram_codes, offsets = _extract_bigrams(texts)
                    prev_hashes, word_hashes = (hashes[codes] for codes in bigram_codes)
                    dedup_keys = combine_hashes(
                        combine_hashes(prev_hashes, word_hashes),
                        offsets_to_segment_ids(offsets).astype(np.uint64),
                    )
                    unique_indices = np.unique(dedup_keys, return_index=True)[1]
                    pairs = (
                        column[unique_indices].view(np.int64)
                        for column in (prev_hashes, word_hashes)
                    )
                    yield *pairs, np.full(len(unique_indices), bool(label))

    return (
        map_batches(
            sample,
            "previous BIGINT, word BIGINT, toxic BOOLEAN",
            extract_distinct_bigrams,
        )
        .groupBy("previous", "word")
        .agg(F.count("*").alias("n"), F.count_if("toxic").alias("n1"))
        .withColumn("n0", F.col("n") - F.col("n1"))
    )


def _count_word_contexts(bigrams: DataFrame) -> DataFrame:
    """Count each word's distinct left contexts per class and the bigram occurrences it starts."""
    unpivoted = bigrams.selectExpr(
        "stack(2, word, n0 > 0, n1 > 0, 0L, previous, false, false, n) AS (word, in0, in1, begun)"
    )
    counts = unpivoted.groupBy("word").agg(
        F.count_if("in0").alias("n0"),
        F.count_if("in1").alias("n1"),
        F.sum("begun").alias("followers"),
    )
    return counts.withColumn("n", F.col("n0") + F.col("n1"))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method, adding one empty non-toxic example."""
    scale = margins.std() if len(margins) and margins.std() else 1.0
    features = np.stack(
        [np.append(margins, 0) / scale, np.ones(len(margins) + 1)], axis=1
    )
    if len(set(labels)) < 2:
        features[:, 0] = 0
    targets = np.append(labels, 0)
    coefficients = np.zeros(2)
    l2_penalty = 0.01
    weighted_features = features.T * np.append(weights, 1)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = weighted_features @ (targets - scores) - l2_penalty * coefficients
        hessian = (
            weighted_features * (scores * (1 - scores))
        ) @ features + l2_penalty * np.eye(2)
        coefficients += np.linalg.solve(hessian, gradient)
    return float(coefficients[0] / scale), float(coefficients[1])
