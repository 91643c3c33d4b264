"""Hashed word shingle sets, and two filters that prune candidate pairs in a set similarity join.

Both filters are lossless: they can produce false positives, but never false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from closingbell.llm.words import (
    NOT_SPACE,
    hash_strings,
    mix_bits,
    sorted_distinct,
    split_words,
)


@dataclass(frozen=True)
class Threshold:
    """Minimum Jaccard similarity for a match, as `shared / total` for exact integer comparisons."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a decimal similarity such as 0.9."""
        if not 0.01 <= similarity <= 1:
            raise ValueError("the similarity must be between 0.01 and 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def smallest_partner(self, size: int) -> int:
        """Return the minimum size of a set that can match a set of this size."""
        return -(-size * self.shared // self.total)

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can match a set of this size."""
        return size * self.total // self.shared

    def max_distance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return self.largest_partner(size) - size

    def is_met(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair matches, given its intersection size and summed set sizes."""
        return overlap * self.total >= (size_sums - overlap) * self.shared

    def band_starts(self) -> list[int]:
        """Return size band lower bounds such that matches fall in the same or adjacent bands."""
        starts = [1]
        while starts[-1] < 2**31:
            starts.append(
                max(self.largest_partner(starts[-1]), starts[-1] * 21 // 20) + 1
            )
        return starts


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct 64-bit shingle hashes in ascending order.

    A text with fewer than `width` words is a single shingle, and a text without words has none.
    """
    words = split_words(texts, NOT_SPACE)
    hashes = hash_strings(words.vocabulary.to_pylist())[words.codes]
    shingles = _rolling_hashes(hashes, width)
    for start, stop in pairwise(words.borders.tolist()):
        if stop - start >= width:
            yield sorted_distinct(shingles[start : stop - width + 1])
        else:
            yield _rolling_hashes(hashes[start:stop], stop - start)


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = mix_bits(hashes)
    for offset in range(1, width):
        combined = mix_bits(combined[:-1] + hashes[offset:])
    return combined


def compute_probes(shingles: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Compute a set's probe digests. Any match shares more than `max_skippable_probes` of them.

    The hash range is split into parts, each with one digest. A shingle in the symmetric difference
    of two sets changes one part, so matching sets differ in at most `max_distance` parts. It is
    therefore enough to emit somewhat more parts than that, largest first. Each part holds several
    shingles from across the text, so unrelated texts rarely collide, whatever the corpus size.
    The part count moves up a level each time the set size quadruples; a set just above a level
    boundary also emits probes for the level below.
    """
    size = len(shingles)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
    digests = [prefix_sums[:0]]
    for level in {
        (n.bit_length() + 1) // 2 for n in (size, threshold.smallest_partner(size)) if n
    }:
        n_parts = (
            _count_probe_parts(threshold.largest_partner(4**level), threshold) * 5 // 4
        )
        counts = np.bincount(
            (((shingles >> 32) * n_parts) >> 32).astype(np.int64), minlength=n_parts
        )
        selected = np.argsort(-counts, kind="stable")[
            : _count_probe_parts(size, threshold)
        ]
        ends = counts.cumsum()[selected]
        digests.append(
            prefix_sums[ends]
            - prefix_sums[ends - counts[selected]]
            + (selected * 64 + level).view("u8")
        )
    return np.concatenate(digests)


def max_skippable_probes(size: int, threshold: Threshold) -> int:
    """Return how many probes a set can skip and still share at least one with every match."""
    return _count_extra_parts(threshold.smallest_partner(size), threshold)


def _count_extra_parts(size: int, threshold: Threshold) -> int:
    return (threshold.max_distance(size) + 7) // 4


def _count_probe_parts(size: int, threshold: Threshold) -> int:
    return threshold.max_distance(size) + 1 + _count_extra_parts(size, threshold)


def find_similar_sets(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray], threshold: Threshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each left set that has matches, with their indices in `right`.

    In a self-join (both sides are the same object), each pair appears once. Every shingle flips
    one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference (Sandes et al., "Bitmap filter", 2020). Exact
    intersections are computed only for pairs that pass this filter.
    """
    left_sizes, right_sizes = (
        np.array([len(shingle_set) for shingle_set in side]) for side in (left, right)
    )
    # Unrelated bitmaps differ in half their bits, which must be well above the maximum distance.
    n_words = 2 + 3 * threshold.max_distance(int(right_sizes.max())) // 64
    left_bitmaps = _build_bitmaps(left, n_words)
    right_bitmaps = left_bitmaps if right is left else _build_bitmaps(right, n_words)
    for i, shingles in enumerate(left):
        start = i + 1 if right is left else 0
        sizes = right_sizes[start:]
        size_sums = sizes + left_sizes[i]
        hamming = np.bitwise_count(right_bitmaps[start:] ^ left_bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming) // 2, np.minimum(sizes, left_sizes[i])
        )
        candidates = np.flatnonzero(threshold.is_met(max_overlap, size_sums))
        if len(candidates):
            overlap = _intersection_sizes(
                shingles, [right[start + j] for j in candidates.tolist()]
            )
            matches = (
                start + candidates[threshold.is_met(overlap, size_sums[candidates])]
            )
            if len(matches):
                yield i, matches


def _build_bitmaps(sets: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    n_bits = 64 * n_words
    flip_counts = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits)
        for shingles in sets
    )
    return np.stack([np.packbits(counts % 2 == 1) for counts in flip_counts]).view(
        np.uint64
    )


def _intersection_sizes(
    shingles: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the size of a sorted set's intersection with each of `other_sets`."""
    values = np.concatenate(other_sets)
    found = shingles.take(np.searchsorted(shingles, values), mode="clip") == values
    starts = np.cumsum([0, *map(len, other_sets[:-1])])
    return np.add.reduceat(found, starts, dtype=np.int64)
