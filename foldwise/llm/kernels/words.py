"""Dictionary-encode a block of texts into its distinct words and a list of word indices per text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from foldwise.kernels.arrow import to_list_array

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sliding window size. Each byte is packed with the bytes that follow it into one little-endian integer.
WINDOW_BYTES = 4
# Bytes that can start a whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"))
_SCAN_CHUNK_BYTES = 2**20


def dictionary_encode_words(
    texts: pa.Array, pattern: str, mergeable: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the distinct words as lists of byte windows, and each text as a list of indices into those words.

    Words are the matches of ``pattern``, split further between adjacent bytes that no BPE merge can join, according to
    ``mergeable``. With ``SPLIT_PATTERN``, every space not followed by whitespace starts a match. Texts are pre-split
    there, so the pattern runs once per distinct segment and skips segments that are only letters.
    """
    is_default_pattern = pattern == SPLIT_PATTERN
    segments, segments_by_text = _split_and_encode(
        texts.cast(pa.binary()),
        lambda byte, next_byte: _is_space_before_word(byte, next_byte)
        & is_default_pattern,
        0,
    )
    is_single_word = (
        np.asarray(pc.match_substring_regex(segments.view(pa.string()), r"^ ?\pL+$"))
        & is_default_pattern
    )
    matches = map(
        regex.compile(pattern).findall,
        segments.filter(~is_single_word).view(pa.string()).to_pylist(),
    )
    match_lists = [
        to_list_array(
            segments.filter(is_single_word), np.ones(is_single_word.sum(), int)
        ),
        pa.array(matches, pa.list_(pa.binary())),
    ]
    matches_by_segment = pa.concat_arrays(match_lists).take(
        np.argsort(~is_single_word, kind="stable").argsort()
    )
    words, words_by_match = _split_and_encode(
        matches_by_segment.values,
        lambda byte, next_byte: ~mergeable[byte, next_byte],
        1,
    )
    word_indices = _flat_map_lists(
        segments_by_text,
        _flat_map_lists(matches_by_segment, words_by_match).take(
            segments_by_text.values
        ),
    )
    return _to_byte_windows(words), word_indices


def _to_byte_windows(words: pa.BinaryArray) -> pa.ListArray:
    """Return the window starting at each byte of each word, zero-padded past the end of the word."""
    offsets, data = _offsets_and_bytes(words)
    lengths = np.diff(offsets)
    padded = np.pad(data, (0, WINDOW_BYTES))
    windows = np.ndarray(len(data), "<i4", padded, strides=1).copy()
    for remaining in range(1, WINDOW_BYTES):
        windows[offsets[1:][lengths >= remaining] - remaining] &= 256**remaining - 1
    return to_list_array(pa.array(windows), lengths)


def _is_space_before_word(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    return (byte == ord(" ")) & ~_MAY_BE_SPACE[next_byte]


def _split_and_encode(
    strings: pa.BinaryArray, is_boundary: Callable, shift: int
) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Split the strings and return the distinct parts, plus a list of part indices per string.

    Where two adjacent bytes satisfy ``is_boundary``, a new part starts ``shift`` bytes after the first of them.
    """
    offsets, data = _offsets_and_bytes(strings)
    boundaries = []
    for start in range(0, len(data) + 1, _SCAN_CHUNK_BYTES):
        scan_start = max(start - shift, 0)
        mask = np.zeros(_SCAN_CHUNK_BYTES + 1, bool)
        chunk = data[scan_start : scan_start + _SCAN_CHUNK_BYTES + 1]
        mask[scan_start + shift - start :][: len(chunk[1:])] = is_boundary(
            chunk[:-1], chunk[1:]
        )
        mask[
            offsets[(offsets >= start) & (offsets < start + _SCAN_CHUNK_BYTES)] - start
        ] = True
        boundaries.append(start + np.flatnonzero(mask[:-1]).astype(np.int32))
    boundaries = np.concatenate(boundaries)
    parts = pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, *map(pa.py_buffer, (boundaries, data))]
    )
    encoded = parts.dictionary_encode()
    return encoded.dictionary, to_list_array(
        encoded.indices, np.diff(boundaries.searchsorted(offsets))
    )


def _flat_map_lists(outer: pa.ListArray, inner: pa.ListArray) -> pa.ListArray:
    """Replace each element of the ``outer`` lists with the elements of the corresponding ``inner`` list."""
    return pa.ListArray.from_arrays(inner.offsets.take(outer.offsets), inner.values)


def _offsets_and_bytes(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
