"""Text normalization and pre-tokenization matching a byte-level tokenizer from `tokenizers`."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tarnhouse.llm.words import TokenizedTexts, join_texts

# Byte-level pre-tokens use only lower code points; placeholders for added tokens start here.
FIRST_ADDED_TOKEN = 0x200

# Visible Latin characters, which all Unicode versions and regex engines treat the same way.
_PLAIN_RANGES = ((0x21, 0x7E), (0xA1, 0x24F))
_PLAIN_WORD = (
    "^[" + "".join(f"{chr(low)}-{chr(high)}" for low, high in _PLAIN_RANGES) + "]*$"
)

# Normalizer config of a tokenizer that lowercases, drops whitespace and splits on a single regex.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Sentinel that terminates a unit's pre-tokens. It is not in the byte-level alphabet.
_UNIT_END = "\n"


class PreTokenizer:
    """Splits texts into units, and each distinct unit into byte-level encoded pre-tokens.

    A unit is a word if the tokenizer drops whitespace, and otherwise a whole text. Splitting is
    delegated to `tokenizers`, except for a fast path that applies its regex to Latin words in bulk.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self.added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._stand_ins = {
            token: chr(FIRST_ADDED_TOKEN + i) for i, token in enumerate(self.added)
        }
        longest_first = map(re.escape, sorted(self.added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._word_pattern = None
        if (config["normalizer"] or {}).get("normalizers") == _LOWERCASE_NORMALIZERS:
            steps = config["pre_tokenizer"].get("pretokenizers", [{}])
            if steps[0].get("invert") and list(self._cut("a b")) == [
                "a",
                "b",
                _UNIT_END,
            ]:
                self._word_pattern = regex.compile(
                    f"{_UNIT_END}|{steps[0]['pattern']['Regex']}"
                )
        byte_encoder = ByteLevel(add_prefix_space=False, use_regex=False)
        lowercase_chars = "".join(
            map(chr, range(0xA1, _PLAIN_RANGES[-1][1] + 1))
        ).lower()
        self._spellings = {
            ord(char): byte_encoder.pre_tokenize_str(char)[0][0]
            for char in lowercase_chars
        }

    def split(self, texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
        """Return the units of each text and the pre-tokens of each distinct unit."""
        if self._word_pattern is None:
            units = TokenizedTexts.from_lists(
                pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
            )
            return units, _group_by_unit([self._cut_each(units.distinct)])
        units = TokenizedTexts.split(texts)
        is_plain = pc.match_substring_regex(units.distinct, _PLAIN_WORD)
        for token in self.added:
            is_plain = pc.and_not(is_plain, pc.match_substring(units.distinct, token))
        plain_words, other_words = (
            units.distinct.filter(mask) for mask in (is_plain, pc.invert(is_plain))
        )
        mask = is_plain.to_numpy(zero_copy_only=False)
        code_mapping = (
            np.where(mask, np.cumsum(mask), len(plain_words) + np.cumsum(~mask)) - 1
        )
        codes = code_mapping.astype(np.int32)[units.codes]
        units = TokenizedTexts(
            pa.concat_arrays([plain_words, other_words]), codes, units.offsets
        )
        return units, _group_by_unit(
            [self._cut_plain(plain_words), self._cut_each(other_words)]
        )

    def _cut_plain(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return pa.array([], pa.string())
        lowercased = join_texts(words, _UNIT_END).lower() + _UNIT_END
        pre_tokens = pa.array(self._word_pattern.findall(lowercased), pa.string())
        is_non_ascii = pc.invert(pc.string_is_ascii(pre_tokens))
        encoded = [
            token.translate(self._spellings)
            for token in pre_tokens.filter(is_non_ascii).tolist()
        ]
        return pc.replace_with_mask(
            pre_tokens, is_non_ascii, pa.array(encoded, pa.string())
        )

    def _cut_each(self, units: pa.Array) -> pa.Array:
        chunks = [pa.array(self._cut(unit.as_py()), pa.string()) for unit in units]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _cut(self, unit: str) -> Iterator[str]:
        for segment in self._added_pattern.split(unit):
            if segment in self._stand_ins:
                yield self._stand_ins[segment]
                continue
            normalized = (
                segment
                if self._normalizer is None
                else self._normalizer.normalize_str(segment)
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                yield pre_token
        yield _UNIT_END


def _group_by_unit(streams: list[pa.Array]) -> TokenizedTexts:
    stream = pa.concat_arrays(streams)
    is_end = pc.equal(stream, _UNIT_END)
    ends = np.flatnonzero(is_end.to_numpy(zero_copy_only=False))
    offsets = np.append(0, ends - np.arange(len(ends)))
    return TokenizedTexts.from_lists(
        pa.ListArray.from_arrays(offsets, stream.filter(pc.invert(is_end)))
    )
