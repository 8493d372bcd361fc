"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. The labelled
vectors of each language are clustered with spherical k-means, so that different registers and
spellings get their own centroids. A text is assigned the language of the centroid with the highest
cosine similarity, and is rejected if that similarity is far below what is typical for labelled
texts of the same language and length. Length is measured in distinct n-grams, so that repetition
alone doesn't cause a rejection.

Document frequencies and typical similarities are computed on all labelled texts. Only the
clustering runs on a sample, of at most `sample_per_language` distinct texts per language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    Columns,
    slice_by_bytes,
    sum_vectors,
    with_computed_columns,
)
from tarnhouse.llm.columns import sanitize_text
from tarnhouse.llm.memory import broadcast_model
from tarnhouse.llm.words import (
    to_code_points,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
)
from tarnhouse.plans.joins import broadcast_if_small
from tarnhouse.plans.scratch import ScratchSpace

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 18
_FEATURES = 2**_FEATURE_BITS
# Odd multiplier (about 2**32 / golden ratio) that mixes each code point into the rolling hash.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 2**18
_CLUSTERING_STEPS = 5
# Conservative size estimate for one language's row in a broadcast join.
_LANGUAGE_BYTES = 256


@dataclass(frozen=True)
class Centroids:
    """A fitted nearest-centroid classifier.

    `vectors` has one column per centroid, and `languages` holds each centroid's language. `typical`
    maps each language to text lengths (in distinct n-grams) and the mean cosine similarity of its
    labelled texts at each length.
    """

    idf: np.ndarray
    vectors: np.ndarray
    languages: tuple[str, ...]
    typical: dict[str, np.ndarray]


def fit(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    max_centroids: int = 512,
) -> Centroids:
    """Fit the classifier on `text` and `lang`, ignoring rows with a null `lang` or no letters.

    Each centroid adds 1 MiB to the broadcast model, so a ValueError is raised if more than
    `max_centroids` are required.
    """
    n_languages = labelled.agg(F.count_distinct("lang")).first()[0]
    if n_languages * centroids_per_language > max_centroids:
        raise ValueError(
            f"{n_languages} languages need more than {max_centroids} centroids"
        )
    examples = labelled.select("lang", sanitize_text().alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _compute_idf(examples)
    with ScratchSpace(labelled.sparkSession) as scratch:
        sample = _sample_per_language(examples, sample_per_language, scratch)
        clusters = _cluster_per_language(
            sample, idf, centroids_per_language, sample_per_language
        ).toArrow()
    clusters = clusters.sort_by([("lang", "ascending"), ("cluster", "ascending")])
    vectors = np.frombuffer(b"".join(clusters["vector"].to_pylist()), np.float32)
    model = Centroids(
        idf,
        vectors.reshape(-1, _FEATURES).T.copy(),
        tuple(clusters["lang"].to_pylist()),
        {},
    )
    return replace(model, typical=_typical_cosines(examples, model))


def identify(
    docs: DataFrame, model: Centroids, min_score_ratio: float = 0.5
) -> DataFrame:
    """Predict the language of each `text`.

    Adds lang_pred, score (cosine similarity, 0 to 1), n_grams (distinct count) and rejected.

    A text is rejected if its score is below `min_score_ratio` times the typical score, but is still
    assigned the nearest language. A text that is null or has no letters gets "und", scores 0 and is
    rejected. Ties go to the language that sorts first. An empty model predicts "und" and rejects
    only texts without letters. All rows are preserved, including duplicates, and input columns with
    the same name as an output column are overwritten.
    """
    model_bc = broadcast_model(docs, model)

    def predict_batch(batch: pa.Array) -> Iterator[Columns]:
        for texts in slice_by_bytes(batch, _SLICE_BYTES):
            yield _identify_batch(texts, model_bc.value, min_score_ratio)

    schema = "lang_pred STRING, score DOUBLE, n_grams BIGINT, rejected BOOLEAN"
    return with_computed_columns(docs, sanitize_text(), schema, predict_batch)


class _NGrams:
    """Hashed n-grams for a batch of texts. Text i has `features[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, text_offsets = _letter_stream(texts)
        hashes = code_points * _HASH_MULTIPLIER
        ids_by_order = []
        for order in range(2, max(_NGRAM_ORDERS) + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in _NGRAM_ORDERS:
                ids_by_order.append((order, hashes >> (32 - _FEATURE_BITS)))
        features, counts = [], []
        for start, end in zip(text_offsets, text_offsets[1:]):
            ngram_ids = [
                ids[start : max(start, end - order + 1)] for order, ids in ids_by_order
            ]
            sorted_ids = np.sort(np.concatenate(ngram_ids))
            run_starts = find_run_starts(sorted_ids)
            features.append(sorted_ids[run_starts])
            counts.append(
                np.append(run_starts[1:], len(sorted_ids))[: len(run_starts)]
                - run_starts
            )
        self.features = np.concatenate(features)
        self.counts = np.concatenate(counts)
        self.offsets = lengths_to_offsets(np.array([len(ids) for ids in features]))

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear TF-IDF weights, L2-normalised per text."""
        weights = (1 + np.log(self.counts, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(segment_sums(weights * weights, self.offsets))
        return weights / np.repeat(norms, np.diff(self.offsets))


def _letter_stream(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return lowercase letter code points, with words delimited by a single 0, and text offsets."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = to_code_points("".join(padded))
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    is_letter = _letter_table().take(code_points)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return (code_points * is_letter)[keep_indices], np.searchsorted(
        keep_indices, offsets
    ).tolist()


@cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _identify_batch(
    texts: pa.Array, model: Centroids, min_score_ratio: float
) -> Columns:
    grams = _NGrams(texts)
    weights = grams.unit_weights(model.idf)
    n_grams = np.diff(grams.offsets)
    # The last column represents UNDETERMINED and is selected only when there is no other candidate.
    cosines = np.zeros((len(texts), len(model.languages) + 1))
    for i, (start, end) in enumerate(zip(grams.offsets, grams.offsets[1:])):
        cosines[i, :-1] = weights[start:end] @ model.vectors.take(
            grams.features[start:end], 0
        )
    nearest = np.where(n_grams > 0, cosines.argmax(axis=1), -1)
    languages = np.array([*model.languages, UNDETERMINED], object)[nearest]
    scores = cosines.max(axis=1).clip(0, 1)
    expected = np.zeros(len(texts))
    for language in model.typical.keys() & set(languages):
        mask = (languages == language) & (n_grams > 0)
        expected[mask] = _expected_cosine(n_grams[mask], *model.typical[language])
    return (
        languages,
        scores,
        n_grams,
        (n_grams == 0) | (scores < min_score_ratio * expected),
    )


def _expected_cosine(
    n_grams: np.ndarray, lengths: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Interpolate the expected cosine similarity over log length.

    Below the shortest measured length, it scales with the square root of the length.
    """
    length_scale = np.sqrt(np.minimum(n_grams / lengths[0], 1))
    return length_scale * np.interp(np.log(n_grams), np.log(lengths), cosines)


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def accumulate_doc_frequencies(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
            np.add.at(acc, _NGrams(texts).features.astype(np.intp), 1.0)
        acc[-1] += batch.num_rows

    totals = sum_vectors(
        examples.select("text"), _FEATURES + 1, accumulate_doc_frequencies
    )
    return (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, sample_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-sample about `sample_size` distinct texts per language without shuffling the rest."""
    hashed = examples.withColumn("lot", F.xxhash64("text"))
    counts = scratch.keep(
        hashed.groupBy("lang").agg(F.count_distinct("lot").alias("n_texts"))
    )
    with_counts = hashed.join(
        broadcast_if_small(counts, counts.count() * _LANGUAGE_BYTES), "lang"
    )
    return with_counts.filter(F.pmod("lot", "n_texts") < sample_size).dropDuplicates(
        ["lang", "lot"]
    )


def _cluster_per_language(
    sample: DataFrame, idf: np.ndarray, n_clusters: int, max_texts: int
) -> DataFrame:
    def vectorize(batch: pa.Array) -> Iterator[Columns]:
        for texts in slice_by_bytes(batch, _SLICE_BYTES):
            grams = _NGrams(texts)
            flat_arrays = grams.features.astype(np.int32), grams.unit_weights(idf)
            yield [
                pa.ListArray.from_arrays(grams.offsets, values)
                for values in flat_arrays
            ]

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")[:max_texts]
        offsets = lengths_to_offsets(pc.list_value_length(group["features"]).to_numpy())
        flat_arrays = (
            pc.list_flatten(group[name]).to_numpy() for name in ("features", "weights")
        )
        centroids = [
            row.tobytes()
            for row in _spherical_k_means(*flat_arrays, offsets, n_clusters)
        ]
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "cluster": range(len(centroids)),
                "vector": centroids,
            }
        )

    schema = "features ARRAY<INT>, weights ARRAY<FLOAT>"
    sparse_vectors = with_computed_columns(sample, F.col("text"), schema, vectorize)
    by_language = sparse_vectors.select("lang", "lot", "features", "weights").groupBy(
        "lang"
    )
    return by_language.applyInArrow(
        fit_centroids, "lang STRING, cluster BIGINT, vector BINARY"
    )


def _spherical_k_means(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, k: int
) -> np.ndarray:
    """Fit up to k unit-length centroids to sparse unit vectors, using round-robin initialisation."""
    text_ids = offsets_to_segment_ids(offsets)
    assignments = np.arange(len(offsets) - 1) % k
    for _ in range(_CLUSTERING_STEPS):
        flat_indices = assignments[text_ids] * _FEATURES + features
        sums = np.bincount(flat_indices, weights, k * _FEATURES).reshape(k, -1)[
            np.unique(assignments)
        ]
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
        cosines = [
            segment_sums(weights * centroid[features], offsets)
            for centroid in centroids
        ]
        assignments = np.argmax(cosines, axis=0)
    return centroids.astype(np.float32)


def _typical_cosines(examples: DataFrame, model: Centroids) -> dict[str, np.ndarray]:
    """Compute the mean length and cosine similarity per language and log2 length bucket."""
    bucket_stats = (
        identify(examples, model)
        .groupBy("lang", F.floor(F.log2("n_grams")).alias("doublings"))
        .agg(F.avg("n_grams").alias("length"), F.avg("score").alias("cosine"))
    )
    curves: dict[str, list[tuple[float, float]]] = {}
    for row in bucket_stats.filter("length > 0").collect():
        curves.setdefault(row.lang, []).append((row.length, row.cosine))
    return {language: np.array(sorted(curve)).T for language, curve in curves.items()}
