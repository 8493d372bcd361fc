"""Byte-pair encoding and decoding, using an index of pair occurrences.

Each task concatenates the distinct pre-tokens of its texts and maps each adjacent symbol pair to
all its positions. It then applies the matching merges in ascending rank order, each to all its
positions at once, and adds the resulting pairs to the index. No shuffle is required.

The tokenizer is a byte-level BPE file from the `tokenizers` library; results match that library's.
"""

import heapq
import json
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from tarnhouse.llm.batches import (
    Columns,
    chunk_ranges,
    slice_by_bytes,
    with_computed_columns,
)
from tarnhouse.llm.columns import sanitize_text
from tarnhouse.llm.memory import broadcast_model
from tarnhouse.llm.pre_tokens import FIRST_ADDED_TOKEN, PreTokenizer
from tarnhouse.llm.words import (
    to_code_points,
    join_texts,
    lengths_to_offsets,
    lookup_indices,
    find_run_starts,
    sorted_distinct,
)

# Columns that `encode` can add. `packed_ids` holds the ids as little-endian uint32 values.
OUTPUT_TYPES = {
    "n_tokens": "BIGINT",
    "token_ids": "ARRAY<INT>",
    "packed_ids": "BINARY",
    "decoded": "STRING",
}

# A partition with more text than this is processed in sequential chunks, with one index each.
_INDEX_BYTES = 6 * 2**20
_OUTPUT_BYTES = 2**20
# Looking up a pair's rank takes several times the memory of its index entry.
_PAIRS_PER_BATCH = 2**17

# Sentinel symbols: the separator between two pre-tokens, and the right half of a merged pair.
_GAP, _MERGED = -1, -2


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    outputs: Sequence[str] = ("n_tokens", "token_ids"),
) -> DataFrame:
    """Encode `text` without truncation and add the requested columns from `OUTPUT_TYPES`.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    Null or empty text produces no tokens. All rows are preserved, including duplicates, and input
    columns with the same name as an output are replaced.
    """
    broadcast_vocab = broadcast_model(docs, Vocabulary(tokenizer_file))

    def encode_batch(batch: pa.Array) -> Iterator[Columns]:
        vocab = broadcast_vocab.value
        converters = {
            "n_tokens": pc.list_value_length,
            "token_ids": lambda ids: ids,
            "packed_ids": _pack_ids,
            "decoded": vocab.decode,
        }
        for texts in slice_by_bytes(batch, _INDEX_BYTES):
            for ids in vocab.encode(texts):
                yield [converters[name](ids) for name in outputs]

    schema = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_computed_columns(docs, sanitize_text(), schema, encode_batch)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` column.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    vocab = Vocabulary(tokenizer_file)
    broadcast_vocab = broadcast_model(df, vocab)

    def decode_batch(batch: pa.ListArray) -> Iterator[Columns]:
        for start, end in chunk_ranges(
            pc.list_value_length(batch).to_numpy(), _OUTPUT_BYTES
        ):
            yield [broadcast_vocab.value.decode(batch[start:end])]

    valid_ids = F.filter(
        "token_ids", lambda token_id: token_id.between(0, len(vocab.tokens) - 1)
    )
    return with_computed_columns(
        df, F.coalesce(valid_ids, F.array()), "decoded STRING", decode_batch
    )


class Vocabulary:
    """The tokens, merges and pre-tokenization rules loaded from a tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        content = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(content)
        config = json.loads(content)
        model = config["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix"):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
        self._pre_tokenizer = PreTokenizer(tokenizer, config)
        self._decoder: decoders.Decoder | None = tokenizer.decoder
        ids = tokenizer.get_vocab()
        self.tokens = pa.array(map(tokenizer.id_to_token, range(len(ids))), pa.string())

        # Code point to symbol lookup tables for non-final and final characters of a pre-token.
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner, self._final = (
            np.array(
                [
                    ids.get(chr(code_point) + suffix, _GAP)
                    for code_point in range(FIRST_ADDED_TOKEN)
                ]
                + [ids[token] for token in self._pre_tokenizer.added]
            )
            for suffix in ("", word_suffix)
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = Merges(np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs]))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids for consecutive slices of `texts`."""
        units, pre_tokens = self._pre_tokenizer.split(texts)
        merged = PairIndex(self._symbols(pre_tokens.distinct), self.merges).merge_all()
        unit_ids = pre_tokens.expand(merged)
        for start, end in chunk_ranges(
            pc.binary_length(texts).to_numpy(), _OUTPUT_BYTES
        ):
            yield units.of_texts(start, end).expand(unit_ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. If the tokenizer has no decoder, join the tokens with spaces."""
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        tokens = pa.ListArray.from_arrays(offsets, self.tokens.take(ids.flatten()))
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())

    def _symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Convert pre-tokens to single-byte token ids, with `_GAP` around each pre-token."""
        code_points = to_code_points("\0" + join_texts(pre_tokens, "\0") + "\0")
        symbols = self._inner[code_points]
        is_final = np.roll(code_points == 0, -1)
        symbols[is_final] = self._final[code_points[is_final]]
        return symbols


class Merges:
    """BPE merge rules (left, right, merged), ordered by rank."""

    def __init__(self, rules: np.ndarray) -> None:
        self.rules = rules
        ranks = np.arange(len(rules))
        rank_by_token = np.full(rules.max() + 1, -1)
        rank_by_token[rules[:, 2]] = ranks
        if (rank_by_token[rules[:, :2]].max(axis=1) >= ranks).any():
            raise ValueError("a merge ranks before one that makes its parts")
        keys = (rules[:, 0] << 32) | rules[:, 1]
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        indices = lookup_indices(self._keys, (left << 32) | right)
        return np.where(indices < 0, -1, self._ranks[indices])


class PairIndex:
    """A doubly linked list of symbols, with an index of the positions of each mergeable pair."""

    def __init__(self, symbols: np.ndarray, merges: Merges) -> None:
        self._symbols, self._merges = symbols, merges
        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(symbols) - 1, _PAIRS_PER_BATCH):
            self._record(positions[:-1][start : start + _PAIRS_PER_BATCH])

    def merge_all(self) -> pa.ListArray:
        """Apply all matching merges in rank order and return the token ids of each pre-token."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        remaining = self._symbols[self._symbols != _MERGED].astype(np.int32)
        gaps = np.flatnonzero(remaining == _GAP)
        return pa.ListArray.from_arrays(
            gaps - np.arange(len(gaps)), remaining[remaining != _GAP]
        )

    def _apply(self, rank: int) -> None:
        symbols = self._symbols
        prev_pos = self._before
        next_pos = self._after
        left, right, merged = self._merges.rules[rank]
        indexed = sorted_distinct(np.concatenate(self._occurrences.pop(rank)))
        # Skip stale entries: a lower-rank merge may have consumed either symbol since indexing.
        positions = indexed[
            (symbols[indexed] == left) & (symbols[next_pos[indexed]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = next_pos[positions]
        symbols[positions], symbols[right_positions] = merged, _MERGED
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        self._record(np.concatenate([prev_pos[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting with the leftmost."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _record(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._occurrences:
                heapq.heappush(self._active_ranks, rank)
            self._occurrences.setdefault(rank, []).append(positions[start:end])


def _pack_ids(ids: pa.ListArray) -> list[bytes]:
    flat_ids = ids.values.to_numpy().astype("<u4")
    offsets = ids.offsets.to_pylist()
    return [flat_ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
