"""Detect benchmark contamination using SimHash over item-sized windows, multi-index hashing and exact verification."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from foldwise.llm.kernels.fingerprints import BITS, from_bits, to_bits
from foldwise.llm.kernels.text import split_normalized_words, concat_ranges

FINGERPRINT_BLOCKS = 8
WINDOW_STARTS_PER_STEP = 256
# Scripts written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_PREFILTER_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakRules:
    """Match thresholds: a window within ``radius`` bits of an item is a leak if it reaches ``min_similarity``.

    At similarity 0.8, fingerprints differ by about 10 +/- 3 bits. An item shorter than ``shingle_words`` is a single
    shingle, and is skipped if it also has fewer than ``min_item_chars`` characters because it would match by chance.
    """

    shingle_words: int = 5
    radius: int = 20
    min_similarity: float = 0.8
    min_item_chars: int = 12

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < 3 * FINGERPRINT_BLOCKS
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"expected shingles of a word or more, a radius below {3 * FINGERPRINT_BLOCKS} and a share above 0"
            )


class Leak(NamedTuple):
    item_id: int | None
    first_word: int
    n_words: int
    distance: int
    similarity: float

    def standing(self) -> tuple:
        return self.similarity, -self.first_word, self.n_words


class Shingles(NamedTuple):
    """Shingle hashes and weights. The weight is the character count, which down-weights short, common words."""

    hashes: np.ndarray
    weights: np.ndarray

    def part(self, start: int, end: int) -> "Shingles":
        return Shingles(self.hashes[start:end], self.weights[start:end])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each window using prefix sums."""
        prefix_sums = np.zeros((len(self.hashes) + 1, BITS), np.int64)
        np.cumsum(
            (2 * to_bits(self.hashes).view(np.int8) - 1) * self.weights[:, None],
            axis=0,
            out=prefix_sums[1:],
        )
        return from_bits(prefix_sums[ends] > prefix_sums[starts])

    def bag(self) -> Counter:
        totals = Counter()
        for shingle, weight in zip(self.hashes.tolist(), self.weights.tolist()):
            totals[shingle] += weight
        return totals


class Words(NamedTuple):
    """The hash, length and source text index of each word. In unspaced scripts, each character counts as a word."""

    hashes: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        words, rows = split_normalized_words(
            pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
        encoded = words.dictionary_encode()
        hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.cast(pa.binary()).to_pylist()),
            np.uint64,
        )
        word_ids = np.asarray(encoded.indices)
        return cls(
            hashes[word_ids],
            np.asarray(pc.utf8_length(encoded.dictionary))[word_ids],
            rows,
            len(texts),
        )


def group_items_by_shingle_width(
    texts: pa.Array, rules: LeakRules
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shingle width, in words, with the indices of the items that use it."""
    words = Words.of(texts)
    counts, chars = (
        np.bincount(words.owners, weights, len(texts))
        for weights in (None, words.lengths)
    )
    widths = np.where(
        counts >= rules.shingle_words,
        rules.shingle_words,
        counts * (chars >= rules.min_item_chars),
    )
    return (
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths[widths > 0]).tolist()
    )


def compute_item_weights(texts: pa.Array, rules: LeakRules) -> Iterator[pa.RecordBatch]:
    """Yield record batches with each shingle's ``key`` and ``width`` and the total ``weight`` of its item."""
    for width, indices in group_items_by_shingle_width(texts, rules):
        shingles, offsets = build_shingles(Words.of(texts.take(indices)), width)
        weights = np.add.reduceat(
            shingles.weights, offsets[:-1], dtype=np.int64
        ).repeat(np.diff(offsets))
        yield pa.record_batch(
            {
                "key": shingles.hashes.view(np.int64),
                "width": 0 * weights + width,
                "weight": weights,
            }
        )


def flag_leak_candidates(
    words: Words, widths: list[int], get_min_weights: Callable, rules: LeakRules
) -> np.ndarray:
    """Flag texts with enough benchmark overlap to contain an item, given the minimum item weight for each shingle."""
    overlap_ratios = np.zeros(words.texts)
    for width in widths:
        shingles, offsets = build_shingles(words, width)
        min_weights = get_min_weights(shingles.hashes)[:, 0]
        matched = np.flatnonzero(min_weights)
        rows = np.searchsorted(offsets, matched, side="right") - 1
        overlap_ratios += np.bincount(
            rows, shingles.weights[matched] / min_weights[matched], words.texts
        )
    return overlap_ratios >= rules.min_similarity * (1 - 1e-9)


def build_shingles(words: Words, width: int) -> tuple[Shingles, np.ndarray]:
    """Return the concatenated shingles of all texts and the offsets that delimit each text."""
    word_hashes, word_lengths, rows, num_texts = words
    count = max(len(rows) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    weights = np.zeros(count, np.int32)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + count]) * _HASH_MULTIPLIER
        hashes ^= hashes >> BITS // 2
        weights += word_lengths[offset : offset + count]
    same_row = rows[:count] == rows[width - 1 :]
    return Shingles(hashes[same_row], weights[same_row]), np.searchsorted(
        rows[:count][same_row], range(num_texts + 1)
    )


class HammingIndex:
    """An index for Hamming radius search within a group of fingerprints (multi-index hashing: Norouzi et al., 2012).

    Each byte of a fingerprint is a block. Any match within the radius has a block that differs by at most
    ``radius // FINGERPRINT_BLOCKS`` bits, so each block is indexed under all values within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= radius // FINGERPRINT_BLOCKS
        )
        keys = (self._keys(fingerprints, groups)[:, None] ^ flip_masks).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.owners = (order // (FINGERPRINT_BLOCKS * len(flip_masks))).astype(np.int32)

    def search(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return a row of (query index, stored fingerprint index, Hamming distance) for each match."""
        keys = self._keys(fingerprints, groups)
        starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - starts
        queries = np.repeat(np.arange(len(keys)) // FINGERPRINT_BLOCKS, counts)
        candidates = self.owners[concat_ranges(starts, counts)]
        distances = np.bitwise_count(
            fingerprints[queries] ^ self.fingerprints[candidates]
        )
        return np.unique(
            np.column_stack([queries, candidates, distances])[distances <= self.radius],
            axis=0,
        )

    @staticmethod
    def _keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint8).reshape(-1, FINGERPRINT_BLOCKS)
        return (
            (groups[:, None] * FINGERPRINT_BLOCKS + np.arange(FINGERPRINT_BLOCKS)) << 8
            | blocks
        ).ravel()


class BenchmarkIndex:
    """A search index over a bounded batch of benchmark items."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, rules: LeakRules):
        self.by_width = [
            _FixedWidthIndex(
                [item_ids[i] for i in indices], texts.take(indices), width, rules
            )
            for width, indices in group_items_by_shingle_width(texts, rules)
        ]

    def find(self, texts: pa.Array) -> Iterator[tuple[int, Leak]]:
        """Yield the text index and best-matching window for each benchmark item found in each text."""
        words = Words.of(texts)
        return (match for index in self.by_width for match in index.find(words))


class _FixedWidthIndex:
    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, width: int, rules: LeakRules
    ):
        self.rules, self.width = rules, width
        self.shingles, offsets = build_shingles(Words.of(texts), width)
        self.items = [
            (item_id, start, end)
            for item_id, (start, end) in zip(item_ids, pairwise(offsets))
        ]
        sizes = np.array([end - start for _, start, end in self.items], np.int64)
        fingerprints = [
            self.shingles.part(start, end).fingerprints([0], [end - start])[0]
            for _, start, end in self.items
        ]
        self.index = HammingIndex(np.array(fingerprints, "<u8"), sizes, rules.radius)
        self.sizes = np.unique(sizes)
        self.screen = np.zeros(2**_PREFILTER_BITS, bool)
        self.screen[self.shingles.hashes >> BITS - _PREFILTER_BITS] = True
        self.known = np.unique(self.shingles.hashes)

    def find(self, words: Words) -> Iterator[tuple[int, Leak]]:
        shingles, offsets = build_shingles(words, self.width)
        in_benchmark = self.screen[shingles.hashes >> BITS - _PREFILTER_BITS]
        candidates = shingles.hashes[in_benchmark]
        in_benchmark[in_benchmark] = (
            self.known.take(np.searchsorted(self.known, candidates), mode="clip")
            == candidates
        )
        for row in np.unique(
            np.searchsorted(offsets, np.flatnonzero(in_benchmark), side="right") - 1
        ).tolist():
            start, end, best_by_item = *offsets[row : row + 2], {}
            for leak in self._leaks(shingles.part(start, end), in_benchmark[start:end]):
                best_by_item[leak.item_id] = max(
                    best_by_item.get(leak.item_id, leak), leak, key=Leak.standing
                )
            yield from ((row, leak) for leak in best_by_item.values())

    def _leaks(self, shingles: Shingles, in_benchmark: np.ndarray) -> Iterator[Leak]:
        for chunk_start in range(0, len(in_benchmark), WINDOW_STARTS_PER_STEP):
            chunk_end = chunk_start + WINDOW_STARTS_PER_STEP + self.sizes[-1]
            if not in_benchmark[chunk_start:chunk_end].any():
                continue
            chunk = shingles.part(chunk_start, chunk_end)
            starts, ends, sizes = self._promising_windows(
                chunk.weights, in_benchmark[chunk_start:chunk_end], chunk_start == 0
            )
            for window, item, distance in self.index.search(
                chunk.fingerprints(starts, ends), sizes
            ).tolist():
                item_id, *bounds = self.items[item]
                start = int(starts[window])
                end = int(ends[window])
                window_bag = chunk.part(start, end).bag()
                item_bag = self.shingles.part(*bounds).bag()
                similarity = (window_bag & item_bag).total() / (
                    window_bag | item_bag
                ).total()
                if similarity >= self.rules.min_similarity:
                    yield Leak(
                        item_id,
                        chunk_start + start,
                        end - start + self.width - 1,
                        distance,
                        similarity,
                    )

    def _promising_windows(
        self, weights: np.ndarray, in_benchmark: np.ndarray, at_text_start: bool
    ) -> tuple:
        """Return the starts, ends and item sizes of the candidate windows that could pass exact verification.

        The fraction of a window's weight found anywhere in the benchmark is an upper bound on its similarity to any
        item, so pruning by it causes no false negatives. A text shorter than an item is treated as a single window.
        """
        starts = np.arange(min(len(weights), WINDOW_STARTS_PER_STEP))[:, None]
        ends = np.minimum(starts + self.sizes, len(weights))
        total_cumsum, matched_cumsum = (
            np.append(0, np.cumsum(values))
            for values in (weights, weights * in_benchmark)
        )
        is_window = (ends - starts == self.sizes) | ((starts == 0) & at_text_start)
        overlap_ratios = (matched_cumsum[ends] - matched_cumsum[starts]) / (
            total_cumsum[ends] - total_cumsum[starts]
        )
        candidate_starts, size_indices = np.nonzero(
            is_window & (overlap_ratios >= self.rules.min_similarity)
        )
        return (
            candidate_starts,
            ends[candidate_starts, size_indices],
            self.sizes[size_indices],
        )
