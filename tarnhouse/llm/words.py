"""Vectorized tokenization and hashing utilities for batches of texts stored as flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# SplitMix64 finalizer multipliers and increment.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text i has the words `distinct[codes[offsets[i]:offsets[i + 1]]]`.

    Per-word values are computed once per distinct word and mapped to occurrences through `codes`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> Self:
        """Build an instance from one list of words per text."""
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, dropping empty words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts)).without_empty()

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def without_empty(self) -> Self:
        """Return the texts with all empty words removed."""
        empty_indices = np.flatnonzero(
            self.codes == pc.index(self.distinct, "").as_py()
        )
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return type(self)(self.distinct, np.delete(self.codes, empty_indices), offsets)

    def of_texts(self, start: int, end: int) -> Self:
        """Return the texts in the index range [start, end)."""
        offsets = self.offsets[start : end + 1]
        return type(self)(
            self.distinct, self.codes[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def expand(self, expansions: pa.ListArray) -> pa.ListArray:
        """Flat-map each text's words through `expansions`, which has one list per distinct word."""
        expanded = expansions.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def to_code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as unsigned 32-bit integers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def join_texts(texts: pa.Array, separator: str) -> str:
    """Concatenate all texts into one string, delimited by `separator`."""
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string()))
    return pc.binary_join(text_list, separator)[0].as_py()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment, returning 0 for empty segments."""
    is_non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][is_non_empty])
    sums = np.zeros(len(is_non_empty), non_empty_sums.dtype)
    sums[is_non_empty] = non_empty_sums
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than `np.unique`, which hashes integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def lookup_indices(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def combine_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Combine each ordered pair of unsigned 64-bit values into a well-mixed 64-bit hash."""
    mixed = first * _GOLDEN_GAMMA + second
    mixed = (mixed ^ (mixed >> 30)) * _HASH_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _HASH_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)
