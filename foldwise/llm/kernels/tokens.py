"""Batch tokenization with a segment cache, at a fraction of the cost of running the tokenizer on every text.

A BPE tokenizer never merges across pre-token boundaries. Texts are therefore split into segments at positions that are
guaranteed to be such boundaries, each distinct segment is tokenized once, and the token ids are reassembled with array
operations. The result is identical to encoding the whole text.
"""

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foldwise.llm.kernels.text import SPACE, concat_ranges

ID_TYPE = np.dtype("<u4")
# Per-worker cache limit for segments and their token ids. When exceeded, the less frequently used half is evicted.
MEMORY_BYTES = 48 * 2**20
SEGMENTS_PER_CALL = 256

# Normalizers and pre-tokenizers for which ``_find_pre_token_boundaries`` is valid.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_KEEP_SPACES_PRE_TOKENIZERS = [_BYTE_LEVEL | {"use_regex": True}]
_DROP_SPACES_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.can_cut = _has_known_boundaries(json.loads(definition))
        self.stretches = pa.array([], pa.large_string())
        self.lengths = np.empty(0, np.int32)
        self.uses = np.empty(0, np.int32)
        self.ids = np.empty(
            0, np.min_scalar_type(max(self.tokenizer.get_vocab().values()))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the number of ids per text."""
        texts = texts.cast(pa.large_string())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_boundary = (
            _find_pre_token_boundaries(data)
            if self.can_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        cache_indices = self._places(
            pa.LargeStringArray.from_buffers(
                len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
            )
        )
        token_offsets = np.append(0, np.cumsum(self.lengths[cache_indices]))[
            np.searchsorted(boundaries, offsets)
        ]
        return (
            np.insert(
                self._ids_at(cache_indices).astype(ID_TYPE), token_offsets[1:], end_id
            ),
            np.diff(token_offsets) + 1,
        )

    def _places(self, segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, tokenizing and caching any misses."""
        if self.stretches.nbytes + self.ids.nbytes > MEMORY_BYTES:
            self._keep(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        encoded = segments.dictionary_encode()
        # Build the hash table on the batch's dictionary, since it is the smaller side.
        batch_indices = np.asarray(
            pc.index_in(self.stretches, encoded.dictionary).fill_null(-1)
        )
        hits = np.flatnonzero(batch_indices >= 0)
        self.uses[hits] += 1
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.stretches) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return cache_indices[np.asarray(encoded.indices)]

    def _learn(self, segments: pa.Array) -> None:
        lengths, ids = [self.lengths], [self.ids]
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            batch = segments[start : start + SEGMENTS_PER_CALL].to_pylist()
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int32), minlength=len(batch)
                ).astype(np.int32)
            )
            ids.append(np.array(encoded.ids, self.ids.dtype))
        self.stretches = pa.concat_arrays([self.stretches, segments])
        self.uses = np.append(self.uses, np.ones(len(segments), np.int32))
        self.lengths, self.ids = np.concatenate(lengths), np.concatenate(ids)

    def _keep(self, places: np.ndarray) -> None:
        self.ids, self.lengths = self._ids_at(places), self.lengths[places]
        self.stretches, self.uses = self.stretches.take(places), self.uses[places] // 2

    def _ids_at(self, places: np.ndarray) -> np.ndarray:
        starts = np.cumsum(self.lengths) - self.lengths
        return self.ids[concat_ranges(starts[places], self.lengths[places])]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, whose segment cache is reused across tasks."""
    return Encoder(definition)


def serialize_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` and serialize each slice as a binary value of little-endian uint32s."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def _has_known_boundaries(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else []
    )
    is_local = all(step in _LOCAL_NORMALIZERS for step in normalizers)
    is_supported = (
        pre_tokenizers == _KEEP_SPACES_PRE_TOKENIZERS and not normalizers
    ) or (pre_tokenizers == _DROP_SPACES_PRE_TOKENIZERS and is_local)
    return is_supported and all(map(_is_split_safe, definition["added_tokens"]))


def _is_split_safe(token: dict) -> bool:
    """Check that no boundary can fall inside an added token or change how the surrounding text is split."""
    is_plain = token["content"].startswith("<") and not any(
        token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return (
        is_plain
        and not _find_pre_token_boundaries(
            np.frombuffer(f"{token['content']}a".encode(), np.uint8)
        ).any()
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_ENDS_WORD = _build_byte_mask(b"\n.,;:!?#$%&*")
_STARTS_WORD = ~_build_byte_mask(
    bytes(range(SPACE + 1)) + _MULTIBYTE_SPACE_LEAD_BYTES + b"<"
)


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token starts over all UTF-8 byte offsets, including the end offset.

    Boundaries fall at the last space before a word, at punctuation after a letter, and at the first word of a line
    when the previous line ends with a period.
    """
    starts_word = _STARTS_WORD.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & starts_word[1:]
    is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _ENDS_WORD.take(data[1:])
    is_boundary[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & starts_word[2:]
    )
    return is_boundary
