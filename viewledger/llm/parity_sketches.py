"""Shingle sets and their parity sketches.

A sketch is an array of blocks, with each shingle XOR-ed into the block selected by its hash. Shared shingles cancel
out, so the number of blocks in which two sketches differ is at most the size of the sets' symmetric difference. That
difference is small for similar sets, so by the pigeonhole principle some of their blocks match exactly. Only sketches
of equal length are comparable: sets are bucketed into power-of-two size bands, and each pair is compared in the band
of its smaller set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from viewledger.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    hash_to_bucket,
)
from viewledger.llm.text import NON_SPACE, Texts, hashed_words


@dataclass(frozen=True)
class Sketches:
    """Parity sketches for a batch of sets, each computed for one of its size bands.

    `signatures` holds hashes of each block's band, position and 64-bit content. A set shares at least `needed` of them
    with any similar set compared in this band. `bits` is the compact sketch: one byte per block, one bit per shingle.
    """

    rows: np.ndarray
    bands: np.ndarray
    signatures: Ragged
    needed: np.ndarray
    bits: Ragged


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose sets of `words`-word shingles have a Jaccard similarity of at least `percent` percent.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `words` words forms one shingle, and
    a text with no words has no shingles and never matches. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def shingles(self, texts: Texts) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        words = hashed_words(texts, NON_SPACE)
        pad_lengths = np.maximum(self.words - words.lengths, 0) * (words.lengths > 0)
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
        hashes = padded.copy()
        for shift in range(1, self.words):
            hashes *= 0x9E3779B97F4A7C15
            hashes[:-shift] += padded[shift:]
        lengths = words.lengths + pad_lengths
        counts = np.maximum(lengths - self.words + 1, 0)
        return Ragged(
            mix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
            lengths_to_offsets(counts),
        ).distinct()

    def tolerance(self, left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference at which sets of these sizes are still similar."""
        return (left_size + right_size) * (100 - self.percent) // (100 + self.percent)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def sketches(self, sets: Ragged) -> Iterator[Sketches]:
        """Sketch each non-empty set in its own size band and in every lower band that could contain a similar set."""
        sizes = sets.lengths
        rows = np.flatnonzero(sizes)
        bands = _size_band(sizes)
        min_bands = _size_band(-(-sizes * self.percent // 100))
        while len(rows):
            active_sets = Ragged(
                sets.values[concat_ranges(sets.offsets[rows], sizes[rows])],
                lengths_to_offsets(sizes[rows]),
            )
            yield self._sketch(rows, active_sets, bands[rows])
            bands = bands - 1
            rows = rows[bands[rows] >= min_bands[rows]]

    def _sketch(self, rows: np.ndarray, sets: Ragged, bands: np.ndarray) -> Sketches:
        sizes, band_max = sets.lengths, (2 << bands) - 1
        max_candidate_size = np.where(
            sizes <= band_max, sizes * 100 // self.percent, band_max
        )
        tolerance = self.tolerance(sizes, max_candidate_size)
        # Use twice as many blocks as the pigeonhole principle requires so that frequent blocks can be skipped.
        widths = 2 * self.tolerance(band_max, band_max * 100 // self.percent) + 1
        offsets = lengths_to_offsets(widths)

        block_indices = np.repeat(offsets[:-1], sizes) + hash_to_bucket(
            sets.values, np.repeat(widths, sizes)
        )
        starts = run_offsets(block_indices)[:-1]
        occupied_blocks = block_indices[starts]
        contents = np.zeros(offsets[-1], np.uint64)
        bits = np.zeros(offsets[-1], np.uint8)
        contents[occupied_blocks] = _xor_runs(sets.values, starts)
        bits[occupied_blocks] = _xor_runs(
            1 << (sets.values.astype(np.uint8) & 7), starts
        )

        # Empty blocks match by chance, so they rank last in every set and are used only to reach `tolerance + 1` blocks.
        mask = Ragged(contents != 0, offsets)
        shortfall = tolerance + 1 - mask.sums(mask.values)
        for row in np.flatnonzero(shortfall > 0):
            mask[row][np.flatnonzero(~mask[row])[: shortfall[row]]] = True
        block_keys = Ragged(
            concat_ranges(bands << 40, widths).view(np.uint64), offsets
        ).where(mask.values)
        signatures = Ragged(
            mix64(contents[mask.values] + block_keys.values), block_keys.offsets
        )
        return Sketches(
            rows,
            bands,
            signatures,
            signatures.lengths - tolerance,
            Ragged(bits, offsets),
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _xor_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    prefix_xor = np.bitwise_xor.accumulate(values)[
        np.append(starts[1:], len(values)) - 1
    ]
    prefix_xor[1:] ^= prefix_xor[:-1].copy()
    return prefix_xor
