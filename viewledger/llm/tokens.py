"""Encode text to token IDs using a `tokenizers` definition file."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from operator import attrgetter
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from tokenizers import Tokenizer

from viewledger.llm.arrays import Ragged, pack, hash_to_bucket, unpack
from viewledger.llm.text import (
    Texts,
    byte_class,
    decode_texts,
    dictionary_encode_rows,
    hash_rows,
)

# The pipeline of a tokenizer that drops whitespace and never merges a letter with the punctuation after it.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# ASCII punctuation, excluding the characters used in special tokens.
_PUNCTUATION_CHARS = "!\"#$%&'()*+,-./:;=?@[\\]^_`{}~"
_SPACE, _LETTER, _STOP = map(
    byte_class, (rb"[ \n]", rb"[A-Za-z]", f"[{re.escape(_PUNCTUATION_CHARS)}]".encode())
)
_BYTE_CLASSES = bytes(
    space + 2 * letter + 3 * punct
    for space, letter, punct in zip(_SPACE, _LETTER, _STOP)
)
_SLOTS_PER_WORD = 8
_MAX_WORD_BYTES = 48
_GET_ID = attrgetter("id")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _NormalizationTable(dict):
    """Translation table from a letter to its normalized, pre-tokenized form, or to a space if it causes a split."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, codepoint: int) -> str:
        (first, _), *rest = self._split(f"a{self._normalize(chr(codepoint))}a")
        self[codepoint] = " " if rest else first[1:-1]
        return self[codepoint]


class _WordEncoder:
    """Passes words directly to the tokenizer's model where possible, since preprocessing costs more than the model."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._merge = tokenizer.model.tokenize
        self._dtype = dtype
        self._spelling = _NormalizationTable(tokenizer)
        self._through_all_steps = lambda text: tokenizer.encode(
            text, add_special_tokens=False
        ).ids
        self._of_stops = lru_cache(self._through_all_steps)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the packed token IDs of each word."""
        ids, offsets = [], [0]
        for word in decode_texts(words):
            if word.isascii() and word.isalpha():
                ids += map(_GET_ID, self._merge(word.lower()))
            else:
                ids += self._of_any_word(word)
            offsets.append(len(ids))
        return pack(np.array(ids, self._dtype), np.array(offsets))

    def _of_any_word(self, word: str) -> list[int]:
        stem = word.rstrip(_PUNCTUATION_CHARS)
        # Normalization and pre-tokenization handle each NFC-composed letter independently.
        if (
            stem.isalpha()
            and is_normalized("NFC", stem)
            and " " not in (normalized := stem.translate(self._spelling))
        ):
            return [
                *map(_GET_ID, self._merge(normalized)),
                *self._of_stops(word[len(stem) :]),
            ]
        return self._through_all_steps(word)


class _WordCache:
    """Caches `encode` results for about `capacity` words, with vectorized lookups.

    The cache is direct-mapped: a word hashes to one slot and is compared in full with the entry there. Frequent words
    appear early, so a slot keeps its first word on collision, and the newest words are evicted when the cache is full.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], capacity: int):
        self._encode, self._capacity = encode, capacity
        # Free slots point to the empty word, which has no token IDs.
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def ids(self, words: pa.Array) -> pa.Array:
        slots = hash_to_bucket(hash_rows(words), len(self._slots))
        entry_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entry_indices), words)
        new_words = words.filter(is_miss)
        new_ids = self._encode(new_words)
        ids = pc.replace_with_mask(self._ids.take(entry_indices), is_miss, new_ids)
        self._remember(
            new_words, new_ids, slots[is_miss.to_numpy(zero_copy_only=False)]
        )
        return ids

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        num_entries = len(self._words)
        if num_entries > self._capacity:
            num_entries = 1 + self._capacity * 3 // 4
            self._slots[self._slots >= num_entries] = 0
        insert_indices = np.flatnonzero(
            (self._slots[slots] == 0)
            & (pc.binary_length(words).to_numpy() <= _MAX_WORD_BYTES)
        )
        self._slots[slots[insert_indices]] = num_entries + np.arange(
            len(insert_indices)
        )
        self._words = pa.concat_arrays(
            [self._words[:num_entries], words.take(insert_indices)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:num_entries], ids.take(insert_indices)]
        )


class Words:
    """Dictionary-encoded words, split before spaces and between a letter and the punctuation after it.

    `forms` holds the normalized words, and `places` holds each text's indices into `forms`.
    """

    def __init__(self, texts: Texts):
        content = unpack(texts, np.uint8)
        boundaries = _find_word_boundaries(content)
        unique_words, indices = dictionary_encode_rows(pack(content.values, boundaries))
        self.forms = _normalize_words(unique_words)
        self.places = Ragged(indices, np.searchsorted(boundaries, content.offsets))

    def joined(self, form_values: pa.Array, dtype: DTypeLike) -> Ragged:
        """Concatenate the values of each text's words, given the packed values for each entry in `forms`."""
        word_values = unpack(
            form_values.cast(pa.large_binary()).take(self.places.values), dtype
        )
        return Ragged(word_values.values, word_values.offsets[self.places.offsets])


class Encoder:
    """Encodes texts without special tokens and appends `end_id` to each. Broadcast it so that workers reuse it.

    If the tokenizer definition shows that words are encoded independently, each distinct word is encoded once
    and up to `remembered_words` are cached, which produces the same IDs several times faster. Otherwise, texts are
    encoded whole.
    """

    def __init__(self, path: str, end_id: int, remembered_words: int = 1_000_000):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        self._remembered_words = max(remembered_words, 1)
        self.end_id = end_id

    def __getstate__(self) -> dict:
        """Omit the tokenizer and cache, which each worker rebuilds, so the serialized size does not grow with use."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def dtype(self) -> np.dtype:
        """The token ID dtype: uint16 if every ID fits, otherwise uint32."""
        return np.dtype(
            "<u2"
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(
            _WordEncoder(self._tokenizer, self.dtype), self._remembered_words
        )

    def encode(self, texts: Texts, words: Words | None = None) -> Ragged:
        """Return each text's token IDs. Null text encodes to just `end_id`. Pass precomputed `words` if available."""
        ids = (
            self._encode_by_word(words or Words(texts))
            if self._by_word
            else self._encode_whole(texts)
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _encode_whole(self, texts: Texts) -> Ragged:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decode_texts(texts)
        )
        return unpack(
            pa.array(
                [array(self.dtype.char, ids).tobytes() for ids in encoded], pa.binary()
            ),
            self.dtype,
        )

    def _encode_by_word(self, words: Words) -> Ragged:
        return words.joined(self._memory.ids(words.forms), self.dtype)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Trim leading spaces and newlines, and lowercase words of only ASCII letters. Neither affects token IDs."""
    trimmed = pc.ascii_ltrim(words.view(pa.string()), " \n")
    return pc.if_else(pc.ascii_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed)


def _find_word_boundaries(content: Ragged) -> np.ndarray:
    """Return split offsets that preserve token IDs: before a space, and between a letter and following punctuation."""
    byte_classes = np.frombuffer(
        (content.values.tobytes() + b" ").translate(_BYTE_CLASSES), np.uint8
    )
    is_boundary = byte_classes == 1
    is_letter = byte_classes == 2
    is_punct = byte_classes == 3
    is_boundary[1:] |= is_letter[:-1] & is_punct[1:]
    is_boundary[content.offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition.get("normalizer") or {}
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = [token["content"] for token in definition.get("added_tokens", ())]
    return (
        normalizer.get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizer.get("pretokenizers") == _WORD_SPLITTERS
        and not any(
            token.isalpha() or set(token) & set(f" \n{_PUNCTUATION_CHARS}")
            for token in added_tokens
        )
    )
