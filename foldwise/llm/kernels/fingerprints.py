"""64-bit SimHash fingerprints (Charikar, 2002) and Hamming distances between them."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

BITS = 64
HASH_SEED = 42
ROWS_PER_COMPARISON = 256


def to_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(hashes, "<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def from_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little").view("<u8")


def compute_simhash(text: bytes, shingle_words: int) -> np.uint64:
    """Compute the SimHash of a UTF-8 text: the bits that are set in more than half of its shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    return from_bits(to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2)[0]


def split_mask(mask: int, num_blocks: int) -> list[int]:
    """Distribute the set bits of ``mask`` round-robin across ``num_blocks`` disjoint masks."""
    bits = [1 << position for position in range(BITS) if mask >> position & 1]
    return [sum(bits[block::num_blocks]) for block in range(num_blocks)]


def find_spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs forming a spanning forest of the graph that links fingerprints within ``max_distance``."""
    starts = range(0, len(fingerprints), ROWS_PER_COMPARISON)
    xor_blocks = (
        fingerprints[start : start + ROWS_PER_COMPARISON, None] ^ fingerprints
        for start in starts
    )
    adjacency = np.concatenate(
        [np.bitwise_count(block) <= max_distance for block in xor_blocks]
    )
    unvisited = np.count_nonzero(adjacency, axis=1) > 1
    for root in np.flatnonzero(unvisited).tolist():
        frontier = [root] if unvisited[root] else []
        while frontier:
            unvisited[frontier] = False
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited
            ).tolist()
            yield from zip(
                repeat(root), frontier
            )  # Nodes link straight to the root, so a pair may exceed max_distance.
