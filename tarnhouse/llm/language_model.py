"""Score texts with a hashed maximum-entropy language model (Mikolov et al., ASRU 2011).

Each word maps to a symbol. The most frequent words get dedicated symbols, and the rest are hashed
by prefix into shared ones. The softmax over symbols is factored into classes:

    P(word | history) = P(class | history) * P(symbol | class, history) * P(word | symbol)

The first two factors are log-linear in n-gram and skip-gram features of the history, which are
hashed into one weight table. They are initialised to the unigram distribution. The last factor is
the word's relative frequency within its symbol, with add-one smoothing.

Training uses every text, one mini-batch per step. Tasks accumulate gradients against the same
broadcast weights, and their sum is applied as a single update. The model is therefore independent
of partitioning, and failed tasks can be retried safely.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    Columns,
    map_batches,
    slice_by_bytes,
    sum_vectors,
    with_computed_columns,
)
from tarnhouse.llm.columns import private_name, sanitize_text
from tarnhouse.llm.counting import most_frequent
from tarnhouse.llm.memory import broadcast_model
from tarnhouse.llm.words import (
    TokenizedTexts,
    combine_hashes,
    hash_strings,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
)
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import materialize

# End-of-sequence token. It is whitespace, so it cannot collide with a word.
END = " "

# There are WIDTH classes of WIDTH symbols. Half of the symbols are reserved for frequent words.
WIDTH = 32
_SYMBOLS = WIDTH * WIDTH
_OWN_SYMBOLS = _SYMBOLS // 2

# History lags for each feature: a bigram, a trigram, and a bigram that skips one word.
_FEATURE_LAGS = ((1,), (1, 2), (2,))
_WEIGHT_ROWS = 2**16

# The step size, and a pseudo-count that keeps weights with few observations near zero.
_LEARNING_RATE = 0.5
_DAMPING = 4.0

_MAX_LEXICON_WORD_LENGTH = 64
# Bytes of text that a task processes at a time. Intermediate arrays use about 20x as much memory.
_SCORING_BYTES = 2 * 2**20
_TRAINING_BYTES = 4 * 2**20
_CHOICES_PER_BATCH = 1024


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary broadcast to every task: END first, then words by descending count."""

    words: pa.Array
    counts: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if out of vocabulary) and symbol."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        word_bytes = words.cast(pa.binary())
        class_bucket = _hash_to_buckets(
            pc.binary_slice(word_bytes, 0, 2), (_SYMBOLS - _OWN_SYMBOLS) // WIDTH
        )
        hashed_symbols = (
            _OWN_SYMBOLS
            + class_bucket * WIDTH
            + _hash_to_buckets(pc.binary_slice(word_bytes, 0, 3), WIDTH)
        )
        return indices, np.where(
            (indices >= 0) & (indices < _OWN_SYMBOLS), indices, hashed_symbols
        )


class _Decisions(NamedTuple):
    """Softmax results for a batch of distinct contexts.

    `rows` and `chances` hold the weight row indices and probabilities per context. For each trigram
    in the `events` slice, `choice` is its context index and `chosen` is its observed outcome.
    """

    events: slice
    rows: list[np.ndarray]
    chances: np.ndarray
    choice: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class Softmax:
    """A class-factored softmax whose weights adjust a prior given by smoothed symbol counts."""

    symbol_counts: np.ndarray
    weights: np.ndarray

    def log10_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return log10 P(last symbol | previous two) for each trigram. See `_trigrams`."""
        # Sorting with the original index in the low bits is several times faster than an argsort.
        packed = np.sort(trigrams.astype(np.int64) << 32 | np.arange(len(trigrams)))
        sorted_trigrams = packed >> 32
        result = np.empty(len(trigrams))
        log_probs = np.zeros(len(trigrams))
        for span, _, probs, context_ids, targets in self._decisions(sorted_trigrams):
            log_probs[span] += np.log10(probs.take(context_ids * WIDTH + targets))
        result[packed & (2**32 - 1)] = log_probs
        return result

    def add_gradient(self, acc: np.ndarray, trigrams: np.ndarray) -> None:
        """Add both gradient terms, each weight's observed and expected count, to `acc` in place."""
        observed, expected = acc.reshape(2, -1)
        sorted_trigrams = np.sort(trigrams)
        starts = find_run_starts(sorted_trigrams)
        counts = np.diff(starts, append=len(sorted_trigrams)).astype(np.float32)
        # Viewing pairs of floats as complex64 halves the work of the scatter-add.
        pair_offsets = np.arange(WIDTH // 2)
        for span, rows, probs, context_ids, targets in self._decisions(
            sorted_trigrams[starts].astype(int)
        ):
            probs *= np.bincount(context_ids, counts[span]).astype(np.float32)[:, None]
            for row in rows:
                np.add.at(observed, row[context_ids] * WIDTH + targets, counts[span])
                flat_indices = (
                    (row * len(pair_offsets))[:, None] + pair_offsets
                ).ravel()
                np.add.at(
                    expected.view(np.complex64),
                    flat_indices,
                    probs.view(np.complex64).ravel(),
                )

    def _decisions(self, trigrams: np.ndarray) -> Iterator[_Decisions]:
        """Yield the class and symbol factors for sorted trigrams, with one softmax per context."""
        counts_by_class = self.symbol_counts.reshape(WIDTH, WIDTH)
        # Row 0 is the prior over classes, and row 1 + c is the prior over symbols in class c.
        priors = np.vstack([counts_by_class.sum(axis=1), counts_by_class])
        priors = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
        ones = np.ones(WIDTH, np.float32)
        for within_class, outcomes in ((False, trigrams // WIDTH), (True, trigrams)):
            contexts = outcomes // WIDTH
            offsets = np.append(find_run_starts(contexts), len(contexts))
            for start in range(0, len(offsets) - 1, _CHOICES_PER_BATCH):
                bounds = offsets[start : start + _CHOICES_PER_BATCH + 1]
                span = slice(bounds[0], bounds[-1])
                batch_contexts = contexts[bounds[:-1]]
                factor_ids = (
                    1 + batch_contexts % WIDTH
                    if within_class
                    else np.zeros_like(batch_contexts)
                )
                rows = _weight_rows(
                    batch_contexts // WIDTH if within_class else batch_contexts,
                    factor_ids,
                )
                probs = priors.take(factor_ids, axis=0)
                for row in rows:
                    probs += self.weights.take(row, axis=0)
                np.exp(probs, out=probs)
                probs /= (probs @ ones)[:, None]
                yield _Decisions(
                    span,
                    rows,
                    probs,
                    offsets_to_segment_ids(bounds),
                    outcomes[span] % WIDTH,
                )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `counts` (word, n) holds the full training vocabulary, with no size limit."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Lexicon
    softmax: Softmax


def fit(
    train_docs: DataFrame, steps: int = 6, lexicon_size: int = 2**18
) -> LanguageModel:
    """Fit the model on the full `text` of every row.

    Null texts are treated as empty, and an empty training set gives a uniform model.
    At most `lexicon_size` words are broadcast; the remaining counts are joined when scoring.
    """
    texts = train_docs.select(sanitize_text().alias("text"))
    counts = materialize(_count_tokens(texts))
    n_tokens, n_distinct, n_texts = counts.agg(
        F.sum("n"), F.count("*"), F.max(F.when(F.col("word") == END, F.col("n")))
    ).first()
    lexicon = _build_lexicon(counts, lexicon_size, n_texts or 0)
    lexicon_bc = broadcast_model(train_docs, lexicon)
    softmax = Softmax(
        _count_symbols(counts, lexicon_bc), np.zeros((_WEIGHT_ROWS, WIDTH), np.float32)
    )
    # Each task sends one gradient, so give it a full partition's worth of text to amortise the cost.
    n_partitions = max(1, -(-texts.rdd.getNumPartitions() // steps))
    for step in range(steps):
        mini_batch = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(steps)) == step
        ).coalesce(n_partitions)
        softmax = _apply_gradient_step(softmax, mini_batch, lexicon_bc)
    lexicon_bc.unpersist()
    return LanguageModel(counts, n_tokens or 0, n_distinct, lexicon, softmax)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score, score and perplexity for each input row.

    `score` is the model's log10 probability of the whole `text`, and `base_score` is the same under
    an add-one unigram model. `n_known` counts the tokens seen in training. A null or empty text is
    scored as just the end token. Rows with null or duplicate ids are scored independently, and
    other columns are ignored.
    """
    model_bc = broadcast_model(docs, (model.lexicon, model.softmax))

    def score_batch(batch: pa.Array) -> Iterator[Columns]:
        for texts in slice_by_bytes(batch, _SCORING_BYTES):
            yield _score_with_lexicon(texts, *model_bc.value)

    schema = (
        "n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_rest DOUBLE, "
        "unlisted ARRAY<STRING>"
    )
    row_id_col = private_name("row")
    partial_scores = with_computed_columns(
        docs.select("doc_id", "text"), sanitize_text(), schema, score_batch
    ).drop("text")
    partial_scores = materialize(
        partial_scores.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    oov_stats = (
        partial_scores.select(row_id_col, F.explode("unlisted").alias("word"))
        .join(model.counts, "word")
        .groupBy(row_id_col)
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("more_counts"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("more_counts", F.lit(0.0))
    log_total = np.log10(model.n_tokens + model.n_distinct + 1)
    return lookup_join(partial_scores, oov_stats, [row_id_col]).select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_rest")).alias("score"),
        F.pow(10.0, -(log_counts + F.col("log_rest")) / F.col("n_tokens")).alias(
            "perplexity"
        ),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _hash_to_buckets(values: pa.Array, n_buckets: int) -> np.ndarray:
    encoded = values.dictionary_encode()
    return (hash_strings(encoded.dictionary) % n_buckets).astype(np.intp)[
        encoded.indices.to_numpy()
    ]


def _trigrams(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each symbol and the previous two as one integer, padding texts with a start symbol."""
    current = symbols.astype(np.int32)
    lag1 = np.roll(current, 1)
    lag1[offsets[:-1]] = _SYMBOLS
    lag2 = np.roll(lag1, 1)
    lag2[offsets[:-1]] = _SYMBOLS
    return (lag1 * (_SYMBOLS + 1) + lag2) * _SYMBOLS + current


def _weight_rows(histories: np.ndarray, factor_ids: np.ndarray) -> list[np.ndarray]:
    """Return the weight row indices for each feature. Rows for the same history are contiguous."""
    lagged_symbols = np.divmod(histories.astype(np.uint64), _SYMBOLS + 1)
    rows = []
    for feature_id, lags in enumerate(_FEATURE_LAGS):
        context_keys = sum(
            lagged_symbols[lag - 1] * (_SYMBOLS + 1) ** i for i, lag in enumerate(lags)
        )
        base_row = combine_hashes(context_keys, np.uint64(feature_id)).view(np.int64)
        rows.append((base_row + factor_ids) & (_WEIGHT_ROWS - 1))
    return rows


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TRAINING_BYTES):
                tokens = _tokenize(chunk)
                counts = np.bincount(tokens.codes)
                yield tokens.distinct.filter(counts > 0), counts[counts > 0]

    partial_counts = map_batches(texts, "word STRING, n BIGINT", count_batch_tokens)
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _build_lexicon(counts: DataFrame, size: int, n_texts: int) -> Lexicon:
    candidates = counts.filter(F.octet_length("word") <= _MAX_LEXICON_WORD_LENGTH)
    top_words = most_frequent(candidates.filter(F.col("word") != END), size).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    return Lexicon(
        pa.array([END, *top_words["word"].to_pylist()]),
        np.append(n_texts, top_words["n"].to_numpy()),
    )


def _count_symbols(counts: DataFrame, lexicon_bc: Broadcast) -> np.ndarray:
    """Sum add-one smoothed word counts by symbol, plus one per shared symbol for unseen words."""

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        _, symbols = lexicon_bc.value.look_up(batch["word"])
        acc += np.bincount(symbols, batch["n"].to_numpy() + 1, _SYMBOLS)

    return (
        sum_vectors(counts, _SYMBOLS, accumulate_counts)
        + (np.arange(_SYMBOLS) >= _OWN_SYMBOLS)
        + 1e-9
    )


def _apply_gradient_step(
    softmax: Softmax, texts: DataFrame, lexicon_bc: Broadcast
) -> Softmax:
    """Apply one gradient update, scaled per weight as in iterative scaling."""
    softmax_bc = broadcast_model(texts, softmax)

    def accumulate_gradient(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in slice_by_bytes(batch["text"], _TRAINING_BYTES):
            tokens = _tokenize(chunk)
            _, symbols = lexicon_bc.value.look_up(tokens.distinct)
            softmax_bc.value.add_gradient(
                acc, _trigrams(symbols[tokens.codes], tokens.offsets)
            )

    totals = sum_vectors(
        texts, 2 * softmax.weights.size, accumulate_gradient, np.float32
    )
    softmax_bc.unpersist()
    observed, expected = totals.reshape(2, *softmax.weights.shape)
    update = _LEARNING_RATE * np.log1p((observed - expected) / (expected + _DAMPING))
    return Softmax(softmax.symbol_counts, softmax.weights + update)


def _score_with_lexicon(texts: pa.Array, lexicon: Lexicon, softmax: Softmax) -> Columns:
    """Return partial scores and the out-of-vocabulary words whose counts still need joining."""
    tokens = _tokenize(texts)
    indices, symbols = (
        values[tokens.codes] for values in lexicon.look_up(tokens.distinct)
    )
    counts = np.where(indices < 0, 0, lexicon.counts[indices])
    log_rest = softmax.log10_probabilities(_trigrams(symbols, tokens.offsets))
    log_rest -= np.log10(softmax.symbol_counts)[symbols]
    oov_positions = np.flatnonzero(indices < 0)
    token_stats = counts > 0, np.log10(counts + 1), log_rest
    return (
        tokens.lengths,
        *(segment_sums(values, tokens.offsets) for values in token_stats),
        pa.ListArray.from_arrays(
            np.searchsorted(oov_positions, tokens.offsets),
            tokens.distinct.take(tokens.codes[oov_positions]),
        ),
    )
