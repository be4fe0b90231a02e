"""BPE model with an end-of-word suffix, loaded from a `tokenizers` JSON file."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from reelrank.llm.batches import (
    Lists,
    lengths_to_bounds,
    from_binary,
    from_lists,
    interleave,
    expand_lists,
)

DEFAULT_FILE = "word_bpe_49k.json"

# The only supported preprocessing pipeline. It allows each word to be encoded independently.
_NORMALISERS = ["NFC", "Replace", "Lowercase"]
_PRE_TOKENIZERS = ["Split", "ByteLevel"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin-1 letters, and printable Latin-1 characters except "<", which starts special tokens. These
# are stable across Unicode versions, so they can bypass the Unicode tables in `tokenizers`.
_PLAIN_LETTERS_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PLAIN_TEXT_PATTERN = "^[!-;=-~¡-ÿ]*$"

# Word length limit for vectorized merging, which takes one pass per byte of the longest word.
MAX_STEPPED_BYTES = 64

_LOW_32_MASK = 0xFFFF_FFFF


class BpeModel:
    """Pre-tokenizes text into words and applies BPE merges, matching `tokenizers` exactly."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"]
        self._definition = config_json
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._letters = _bytes_to_unicode()
        self._inner = np.array([vocab[char] for char in self._letters])
        self._final = np.array([vocab[char + word_suffix] for char in self._letters])
        merges = config["model"]["merges"]
        self._pairs = pa.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self._merged = np.array([vocab[a + b] for a, b in merges])

    @classmethod
    def load(cls, path: str | None = None) -> "BpeModel":
        """Load a model from `path`, defaulting to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def split(self, texts: pa.Array) -> tuple[pa.Array, Lists]:
        """Return the distinct normalized words in `texts` and each text's list of word indices."""
        raw_words, text_bounds = from_lists(pc.ascii_split_whitespace(texts))
        raw_words = raw_words.dictionary_encode()
        is_plain = pc.match_substring_regex(
            raw_words.dictionary, _PLAIN_LETTERS_PATTERN
        )
        plain_words = pc.utf8_lower(raw_words.dictionary.filter(is_plain))
        parts, part_bounds = self._take_apart(
            raw_words.dictionary.filter(pc.invert(is_plain))
        )

        words = pa.concat_arrays([plain_words, parts]).dictionary_encode()
        plain_indices, part_indices = np.split(
            words.indices.to_numpy(), [len(plain_words)]
        )
        indices_by_raw_word = interleave(
            np.asarray(is_plain),
            (plain_indices, np.arange(len(plain_words) + 1)),
            (part_indices, part_bounds),
        )
        return words.dictionary, expand_lists(
            (raw_words.indices, text_bounds), indices_by_raw_word
        )

    def merge(self, words: pa.Array) -> Lists:
        """Apply BPE merges to the words returned by `split` and return each word's token ids."""
        is_special = pc.is_in(words, pa.array(list(self._special), pa.string()))
        use_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), MAX_STEPPED_BYTES)
        )
        fallback_ids = [
            self._merge_singly(word) for word in words.filter(use_fallback).to_pylist()
        ]
        ids, bounds = from_lists(pa.array(fallback_ids, pa.list_(pa.int64())))
        vectorized_ids = self._merge_in_step(words.filter(pc.invert(use_fallback)))
        return interleave(
            np.asarray(use_fallback), (ids.to_numpy(), bounds), vectorized_ids
        )

    def _merge_in_step(self, words: pa.Array) -> Lists:
        """Run vectorized BPE, merging each active word's leftmost lowest-rank pair per pass."""
        data, bounds = from_binary(words)
        symbols = self._inner[data]
        output_mask = np.ones(len(data), bool)
        symbols[bounds[1:] - 1] = self._final[data[bounds[1:] - 1]]
        # No merge rule starts with an end-of-word symbol, so merges never cross word boundaries.
        positions = np.arange(len(data))
        lengths = np.diff(bounds)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), lengths_to_bounds(lengths)[:-1]
            )
            can_merge = best_pairs >> 32 < len(self._merged)
            merge_idx = best_pairs[can_merge] & _LOW_32_MASK
            symbols[positions[merge_idx]] = self._merged[ranks[merge_idx]]
            output_mask[positions[merge_idx + 1]] = False
            left = np.append(merge_idx - 1, merge_idx)
            right = np.append(merge_idx, (merge_idx + 2) % len(positions))
            ranks[left] = self._ranks(
                symbols[positions[left]], symbols[positions[right]]
            )
            is_active = np.repeat(can_merge, lengths)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            lengths = lengths[can_merge] - 1
        return symbols[output_mask], lengths_to_bounds(output_mask)[bounds]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = pc.index_in(pa.array(left << 32 | right), self._pairs)
        return ranks.fill_null(len(self._merged)).to_numpy().astype(np.int64)

    def _merge_singly(self, word: str) -> list[int]:
        if word in self._special:
            return [self._special[word]]
        byte_chars = "".join(self._letters[byte] for byte in word.encode())
        return [token.id for token in self._library.model.tokenize(byte_chars)]

    def _take_apart(self, raw_words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        find_words = regex.compile(_WORD_PATTERN).findall
        plain_mask = np.asarray(
            pc.match_substring_regex(raw_words, _PLAIN_TEXT_PATTERN)
        ).tolist()
        parts = [
            find_words(raw_word.lower()) if is_plain else self._take_apart_any(raw_word)
            for raw_word, is_plain in zip(np.asarray(raw_words), plain_mask)
        ]
        return from_lists(pa.array(parts, pa.list_(pa.string())))

    def _take_apart_any(self, raw_word: str) -> list[str]:
        words = []
        pre_tokenizer = self._library.pre_tokenizer[0]
        for part in self._special_pattern.split(raw_word):
            if part in self._special:
                words.append(part)
            else:
                normalized = self._library.normalizer.normalize_str(part)
                words += [
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    @cached_property
    def _special_pattern(self) -> "regex.Pattern":
        return regex.compile(r"(\L<tokens>)", tokens=list(self._special))

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        config["model"].get("end_of_word_suffix")
        and [step["type"] for step in normalizers] == _NORMALISERS
        and [step["type"] for step in pre_tokenizers] == _PRE_TOKENIZERS
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and config["decoder"] is None
    ):
        raise ValueError(
            "only lower-casing byte-pair vocabularies with word ends are supported"
        )
