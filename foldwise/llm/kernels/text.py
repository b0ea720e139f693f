"""Vectorized helpers for processing batches of text as arrays of code points and words."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

BATCH_BYTES = 4 * 2**20
SPACE = ord(" ")


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split the batch into slices whose total ``sizes`` exceed ``limit`` by at most one row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    for start, end in pairwise([*starts.tolist(), batch.num_rows]):
        yield batch[start:end]


def limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``BATCH_BYTES`` of ``text``."""
    for batch in batches:
        yield from slice_by_size(
            batch, np.asarray(pc.binary_length(batch["text"])), BATCH_BYTES
        )


def normalize_text(text: str) -> str:
    """Normalize compatibility forms such as full-width letters (NFKC), then apply case folding."""
    return unicodedata.normalize("NFKC", text).casefold()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def from_code_points(code_points: np.ndarray) -> str:
    return str(code_points.astype("<u4", copy=False).data, "utf-32-le", "surrogatepass")


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for the given regex character class."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    for run in regex.finditer(f"{pattern}+", from_code_points(np.arange(len(mask)))):
        mask[run.start() : run.end()] = True
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def split_words(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all words (runs of letters and digits) in order, and the index of each word's source text."""
    space_delimited = [
        from_code_points(_build_separator_table().take(to_code_points(text)))
        for text in texts
    ]
    word_lists = pc.ascii_split_whitespace(pa.array(space_delimited, pa.string()))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return words.filter(is_nonempty), np.asarray(
        word_lists.value_parent_indices().filter(is_nonempty)
    )


def split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalize the texts, then split them with ``split_words``."""
    return split_words([normalize_text(text) for text in texts.to_pylist()])


def lookup_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return np.asarray(pc.index_in(words, vocabulary).fill_null(-1))


@cache
def _build_separator_table() -> np.ndarray:
    is_word_char = character_class(r"[\p{L}\p{M}\p{N}]")
    return np.where(is_word_char, np.arange(len(is_word_char)), SPACE).astype("<u4")
