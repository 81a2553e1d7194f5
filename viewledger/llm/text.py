"""Vectorized word and byte n-gram extraction. Lowercasing is ASCII-only, and null text is treated as empty."""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from viewledger.llm.arrays import Ragged, mix64, concat_ranges, run_offsets, unpack

Texts = pa.Array | pa.ChunkedArray


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9a-z\x80-\xFF]")

# This byte never occurs in valid UTF-8, so it can mark the start and end of a text.
BOUNDARY = b"\xff"

_LONG_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_KEY_BYTES, _TAIL_FACTOR = 16, 0x9E3779B97F4A7C15
_KEY_MASKS = np.array(
    [
        (_LOW_BYTE_MASKS[min(count, 8)], _LOW_BYTE_MASKS[max(count - 8, 0)])
        for count in range(_KEY_BYTES)
    ]
)


def iter_batch_slices(texts: Texts, size: int) -> Iterator[slice]:
    """Yield row slices of about `size` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.cumsum(lengths) - lengths
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // size).tolist())
    )


def decode_texts(texts: Texts) -> list[str]:
    """Decode texts to strings, substituting the replacement character for invalid UTF-8."""
    rows = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") if text else "" for text in rows]


def hashed_words(texts: Texts, letters: bytes, ending: bytes = b"") -> Ragged:
    """Return a 64-bit hash per word (a maximal run of `letters`). `ending` is appended to each text as an extra word."""
    data, offsets = _concat_texts(texts, b" ", b" " + ending + b" ")
    in_word = np.frombuffer(data.translate(letters), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    return Ragged(
        _hash_spans(data, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, offsets),
    )


def hash_rows(rows: Texts) -> np.ndarray:
    """Return a case-sensitive 64-bit hash of each row's raw bytes."""
    content = unpack(rows, np.uint8)
    return _hash_spans(
        content.values.tobytes() + b" " * 8, content.offsets[:-1], content.lengths
    )


def dictionary_encode_rows(rows: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct rows and each row's index into them. Like `dictionary_encode`, but faster for short rows."""
    content = unpack(rows, np.uint8)
    data = content.values.tobytes() + b" " * _KEY_BYTES
    lengths = content.lengths
    # Two integers uniquely identify a value: the bytes and length of a short row, or the dictionary index of a long one.
    keys = np.ndarray((len(content.values) + 1,), f"V{_KEY_BYTES}", data, strides=(1,))[
        content.offsets[:-1]
    ]
    keys = keys.view("<u8").reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
    heads = keys[:, 0]
    tails = keys[:, 1] << 8 | lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths >= _KEY_BYTES)
    heads[long_indices], tails[long_indices] = (
        rows.take(long_indices).dictionary_encode().indices.to_numpy(),
        _KEY_BYTES,
    )
    hashes = (tails * _TAIL_FACTOR + heads) * 0xBF58476D1CE4E5B9
    codes, unique_hashes = pd.factorize(hashes.view(np.int64), size_hint=len(rows) // 4)
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[codes] = np.arange(len(rows))
    # Equal hashes and equal tails imply equal heads, so comparing tails detects any hash collision.
    if np.array_equal(tails.take(unique_indices).take(codes), tails):
        return rows.take(unique_indices), codes
    encoded = rows.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = _sliding_8byte_view(data, "<u8")
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * 0xD6E8FEB86659FD93
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending.tolist():
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def byte_grams(texts: Texts, width: int, padding: bytes) -> Ragged:
    """Return the big-endian `width`-byte n-gram ending at each byte of a text and at one trailing `padding` byte."""
    data, offsets = _concat_texts(texts, padding * (width - 1), padding)
    is_valid_start = np.ones(offsets[-1], bool)
    is_valid_start[
        concat_ranges(offsets[1:] - width + 1, np.full(len(texts), width - 1))
    ] = False
    grams = _sliding_8byte_view(data, ">u8")[: offsets[-1]].astype(np.uint64)
    grams >>= 64 - 8 * width
    return Ragged(
        grams[is_valid_start], offsets - np.arange(len(offsets)) * (width - 1)
    )


def _concat_texts(
    texts: Texts, before: bytes, after: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate lowercased texts wrapped in `before` and `after`, padded to allow an 8-byte read at any offset."""
    before, after, separator = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.large_binary()).fill_null(b""), after, separator
    )
    rows = unpack(wrapped, np.uint8)
    return rows.values.tobytes().lower() + b" " * 8, rows.offsets


def _sliding_8byte_view(data: bytes, dtype: str) -> np.ndarray:
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))
