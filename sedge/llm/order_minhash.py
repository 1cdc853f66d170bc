"""Order MinHash (Marçais et al. 2019) and banded alignment over the word shingles of individual texts."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from sedge.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASHES_PER_BATCH = 1 << 22
_FIRST_BAND, _COLUMNS_AT_ONCE = 32, 256


@dataclass(frozen=True)
class Similarity:
    """Criteria for treating two texts as near-duplicates.

    Each text is represented as a sequence of shingles of ``shingle_words`` words. Similarity is
    ``1 - edit_distance / max_length`` over these sequences and must reach ``threshold``. Texts are aligned only if
    at least ``min_agreeing`` of their ``sketches`` sketches match, each built from ``picks`` shingles. With the
    defaults, the false negative rate is about 1e-4 at the threshold and below 1e-9 at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 40
    min_agreeing: int = 3

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.min_agreeing <= self.sketches):
            raise ValueError(
                "threshold must be over 0 and at most 1, and min_agreeing from 1 to sketches"
            )
        if min(self.shingle_words, self.picks) < 1:
            raise ValueError("shingle_words and picks must be positive")

    def shingles(self, text: str) -> np.ndarray:
        """Return shingle hashes in text order, ignoring case and punctuation.

        A text with fewer than ``shingle_words`` words, or none, produces a single shingle.
        """
        words = split_words(text.lower()) or [text.encode()]
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        shingles = word_hashes[: max(1, len(words) - self.shingle_words + 1)]
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles = (
                shingles * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingles)]
            )
        return shingles

    def sketch(self, shingles: np.ndarray, occurrence_hashes: np.ndarray) -> np.ndarray:
        """For each hash function, select the shingle occurrences with the smallest hashes and hash them in text order."""
        min_positions = np.empty(
            (min(self.picks, len(shingles)), self.sketches), np.intp
        )
        batch_size = max(1, _HASHES_PER_BATCH // len(shingles))
        high_bits = (occurrence_hashes >> 32).astype(np.uint32)
        for start in range(0, self.sketches, batch_size):
            hashes = self._multipliers[start : start + batch_size, None] * high_bits
            for positions in min_positions[:, start : start + batch_size]:
                positions[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), positions] = 0xFFFFFFFF
        sketch = np.arange(self.sketches, dtype=np.uint64)
        for positions in np.sort(min_positions, axis=0):
            sketch = (sketch ^ (sketch >> 29)) * _HASH_MULTIPLIER + shingles[positions]
        return sketch.view(np.int64)

    def edits_allowed(self, max_length: np.ndarray | int) -> np.ndarray:
        return np.floor(max_length * (1 - self.threshold) + 1e-6).astype(np.int64)

    def aligns(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two sequences meet the similarity threshold.

        Near-duplicates align close to the diagonal, so narrow bands are tried first.
        """
        max_edits = int(self.edits_allowed(max(len(first), len(second))))
        if len(first) == len(second) and np.count_nonzero(first != second) <= max_edits:
            return True
        # An alignment more than max_band away from the start and end diagonals would exceed max_edits.
        max_band = (max_edits - abs(len(first) - len(second))) // 2
        band = _FIRST_BAND
        while band * 2 < max_band:
            if banded_distance(first, second, band) <= max_edits:
                return True
            band *= 8
        return max_band >= 0 and banded_distance(first, second, max_band) <= max_edits

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.sketches)],
            np.uint32,
        )


def hash_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of prior occurrences."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        prior_counts = np.empty(len(shingles), np.uint64)
        prior_counts[np.argsort(shingles, kind="stable")] = np.arange(
            len(sorted_shingles)
        ) - np.searchsorted(sorted_shingles, sorted_shingles)
        shingles = shingles + prior_counts * _HASH_MULTIPLIER
    return (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER


def banded_distance(first: np.ndarray, second: np.ndarray, band: int) -> int:
    """Return an upper bound on the edit distance, exact if an optimal alignment is within ``band`` of the diagonals.

    Columns of the distance matrix are stored as bit vectors of positive and negative vertical deltas (Myers 1999),
    over a sliding window of rows that follows the band.
    """
    columns, rows = sorted((first, second), key=len)
    top = bottom = top_distance = vert_pos = vert_neg = 0
    for start in range(0, len(columns), _COLUMNS_AT_ONCE):
        symbols = columns[start : start + _COLUMNS_AT_ONCE]
        shift = max(0, start - band) - top
        dropped_mask = (1 << shift) - 1
        top_distance += (
            (vert_pos & dropped_mask).bit_count()
            - (vert_neg & dropped_mask).bit_count()
            + len(symbols)
        )
        top += shift
        overlap = bottom - top
        bottom = min(len(rows), start + len(symbols) + len(rows) - len(columns) + band)
        window_mask = (1 << bottom - top) - 1
        vert_pos = vert_pos >> shift | window_mask >> overlap << overlap
        vert_neg = vert_neg >> shift

        match_masks = _build_match_masks(rows[top:bottom], symbols)
        for symbol in symbols.tolist():
            match_or_neg = match_masks[symbol] | vert_neg
            diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
            horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & window_mask
            vert_neg = horiz_pos & diag_zero & window_mask
    return (
        top_distance + vert_pos.bit_count() - vert_neg.bit_count() + len(rows) - bottom
    )


def _build_match_masks(rows: np.ndarray, symbols: np.ndarray) -> dict[int, int]:
    """Map each symbol to a bitmask of the rows that match it."""
    if len(rows) > 8 * _COLUMNS_AT_ONCE:
        packed_masks = {
            symbol: np.packbits(rows == symbol, bitorder="little")
            for symbol in set(symbols.tolist())
        }
        return {
            symbol: int.from_bytes(mask, "little")
            for symbol, mask in packed_masks.items()
        }
    masks = defaultdict(int)
    for row, symbol in enumerate(rows.tolist()):
        masks[symbol] |= 1 << row
    return masks
