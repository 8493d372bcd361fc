"""Count tokens for a unigram tokenizer, using a prefix trie to share dynamic programming state.

The best segmentation of a prefix is independent of the rest of the string. Each task therefore
inserts its distinct pre-tokens into a trie and computes the Viterbi forward score and best-path
token count once per node. A pre-token's count is read from its terminal node. Tokens are never
materialized, and no shuffle is required.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tarnhouse.llm.batches import Columns, slice_by_bytes, with_computed_columns
from tarnhouse.llm.columns import sanitize_text
from tarnhouse.llm.memory import broadcast_model
from tarnhouse.llm.words import (
    TokenizedTexts,
    to_code_points,
    join_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
)

# SentencePiece's space marker, which is prepended to every pre-token.
SPACE = "▁"

# Score penalty for an out-of-vocabulary character, relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
_SLICE_BYTES = 8 * 2**20
_TRIE_BYTES = 2**19
_CODE_POINT_BITS = 21


def read_pieces(model_file: str) -> dict[str, float]:
    """Load a SentencePiece vocabulary as a mapping from piece to natural log-probability.

    BPE models store ranks instead of probabilities, so ranks are converted using Zipf's law. Token
    counts then reflect the most likely segmentation, which may differ from the BPE merge result.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    ranked = sorted(scores, key=scores.get, reverse=True)
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(ranked, start=1)
    }


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add n_pre_tokens, n_tokens and log_probability for the best segmentation of each `text`.

    A pre-token begins at the start of the text and at every space. Out-of-vocabulary characters
    fall back to one token per UTF-8 byte. Ties between segmentations go to the one with fewer
    tokens. Null or empty texts produce zeros. All rows are preserved, including duplicates, and
    existing columns with the same name as an output column are overwritten.
    """
    broadcast_matcher = broadcast_model(docs, PieceSuffixMatcher(pieces))

    def count_batch_tokens(batch: pa.Array) -> Iterator[Columns]:
        for texts in slice_by_bytes(batch, _SLICE_BYTES):
            words = TokenizedTexts.from_lists(pc.split_pattern(texts, " "))
            has_text = pc.binary_length(texts).to_numpy() > 0
            word_stats = _segment_all(words.distinct, broadcast_matcher.value)
            totals = [
                segment_sums(values[words.codes], words.offsets)
                for values in word_stats
            ]
            yield [np.where(has_text, column, 0) for column in (words.lengths, *totals)]

    schema = "n_pre_tokens BIGINT, n_tokens BIGINT, log_probability DOUBLE"
    return with_computed_columns(docs, sanitize_text(), schema, count_batch_tokens)


class PieceSuffixMatcher:
    """Automaton over reversed pieces that finds all pieces ending at a given position."""

    def __init__(self, pieces: Mapping[str, float]) -> None:
        self.fallback_score = min(pieces.values(), default=0.0) - _FALLBACK_PENALTY
        suffixes = sorted(
            {piece[start:] for piece in pieces for start in range(len(piece))}
        )
        states = {suffix: state for state, suffix in enumerate(["", *suffixes])}
        keys = [
            states[suffix[1:]] << _CODE_POINT_BITS | ord(suffix[0])
            for suffix in suffixes
        ]
        self._transitions = pd.Index(keys, dtype=np.int64)
        self.scores = np.array([pieces.get(suffix, -math.inf) for suffix in states])

    def extend(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the states after prepending one character, or 0 where no piece has that suffix."""
        return (
            self._transitions.get_indexer(states << _CODE_POINT_BITS | code_points) + 1
        )


class PrefixTrie:
    """Prefix trie over sorted, distinct, non-empty pre-tokens. Node 0 is the root.

    Each pre-token reuses the nodes of its longest common prefix with the previous one and adds
    nodes for the remainder, so all pre-tokens can be inserted in one vectorized pass.
    """

    def __init__(self, pre_tokens: pa.Array) -> None:
        code_points = to_code_points(join_texts(pre_tokens, ""))
        lengths = pc.utf8_length(pre_tokens).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_ids = offsets_to_segment_ids(offsets)
        positions = np.arange(len(code_points))
        depths = positions - offsets[word_ids] + 1
        prev_lengths = np.append(0, lengths[:-1])[word_ids]
        matches_prev = (depths <= prev_lengths) & (
            code_points == code_points[positions - prev_lengths]
        )
        first_mismatch = np.minimum.reduceat(
            np.where(matches_prev, len(code_points), positions), offsets[:-1]
        )
        is_new = positions >= first_mismatch[word_ids]

        self.points = np.append(0, code_points[is_new])
        self.depths = np.append(0, depths[is_new])
        self.terminals = np.cumsum(offsets[1:] - first_mismatch)
        # A node's parent is the nearest preceding node at depth - 1.
        level_keys = np.sort(self.depths * len(self) + np.arange(len(self)))
        parent_ranks = np.searchsorted(level_keys, level_keys[1:] - len(self)) - 1
        self.level_order = level_keys % len(self)
        self.parents = np.zeros(len(self), np.intp)
        self.parents[self.level_order[1:]] = self.level_order[parent_ranks]

    def __len__(self) -> int:
        return len(self.points)

    def terminal_values(
        self, matcher: PieceSuffixMatcher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's token count and forward score, evaluating every node once."""
        ranks, sources, weights = self._lattice(matcher)
        edge_offsets = np.append(find_run_starts(ranks), len(ranks))
        nodes = self.level_order[1:]
        level_offsets = [*find_run_starts(self.depths[nodes]).tolist(), len(nodes)]
        # NumPy compares complex numbers by real part first: highest score, then fewest tokens.
        forward = np.zeros(len(self), complex)
        for start, end in zip(level_offsets, level_offsets[1:]):
            edges = slice(edge_offsets[start], edge_offsets[end])
            candidates = forward[sources[edges]] + weights[edges]
            forward[nodes[start:end]] = np.maximum.reduceat(
                candidates, edge_offsets[start:end] - edges.start
            )
        terminal_scores = forward[self.terminals]
        return -terminal_scores.imag.astype(np.int64), terminal_scores.real

    def _lattice(self, matcher: PieceSuffixMatcher) -> list[np.ndarray]:
        """Build the edge arrays: target's level-order rank, source node and score - 1j * tokens."""
        sources = self.level_order[1:]
        ranks = np.arange(len(sources))
        states = np.zeros(len(sources), np.int64)
        n_bytes = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], self.points[sources], "right"
        )
        edges = [(ranks, self.parents[sources], matcher.fallback_score - 1j * n_bytes)]
        while len(ranks):
            states = matcher.extend(states, self.points[sources])
            is_active = (states > 0) & (sources > 0)
            ranks = ranks[is_active]
            states = states[is_active]
            sources = self.parents[sources[is_active]]
            scores = matcher.scores[states]
            is_piece = np.isfinite(scores)
            edges.append((ranks[is_piece], sources[is_piece], scores[is_piece] - 1j))
        columns = [np.concatenate(column) for column in zip(*edges)]
        order = np.argsort(columns[0], kind="stable")
        return [column[order] for column in columns]


def _segment_all(
    words: pa.Array, matcher: PieceSuffixMatcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each word's best segmentation.

    Each trie covers a bounded range of the sorted words, which duplicates only one path per trie.
    """
    order = pc.sort_indices(words).to_numpy()
    pre_tokens = pc.utf8_replace_slice(words.take(order), 0, 0, SPACE)
    results = [
        PrefixTrie(chunk).terminal_values(matcher)
        for chunk in slice_by_bytes(pre_tokens, _TRIE_BYTES)
    ]
    counts = np.zeros(len(words), np.int64)
    scores = np.zeros(len(words))
    counts[order], scores[order] = map(np.concatenate, zip(*results))
    return counts, scores
