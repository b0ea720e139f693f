"""Byte-level BPE (Sennrich et al., 2016; Radford et al., 2019) implemented with Spark higher-order functions.

Texts are split into words within each partition, and the words of each block are dictionary-encoded. A literal map
gives the candidate merge ranks for a word's bytes, and a fold applies them in ascending order. Decoding concatenates
the bytes of each token. Nothing is shuffled or persisted, so frequent words cause no skew and a failed task can simply
be retried.

Spark interprets lambdas, so each fold step must use few expressions. The accumulator is a string with one *symbol* per
token, which makes a merge a single ``replace``. A merge only creates pairs of higher rank, so one pass is enough.
Merging an absent pair is a no-op, so false positives among the candidates are harmless.
"""

import base64
import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.kernels.arrow import coalesce_batches, to_list_array
from foldwise.llm.corpus import map_text_batches, select_texts
from foldwise.llm.expressions import let
from foldwise.llm.kernels.words import (
    SPLIT_PATTERN,
    WINDOW_BYTES,
    dictionary_encode_words,
)
from foldwise.llm.tokenizing import read_tokenizer
from foldwise.runtime.tasks import Batches

# Target size of a block of texts that share one word dictionary.
BLOCK_BYTES = 24 * 2**20
# Up to this word length, repeating a merge is cheaper than deduplicating the candidate ranks.
LONG_WORD_BYTES = 32

# Every rank needs a Unicode character as its symbol, and surrogates are not valid characters.
_RANK_BITS = 20
_SURROGATES = range(0xD800, 0xE000)
# The number of rank maps (a prime), and masks that select a window's first three and first two bytes.
_MAP_COUNT = 16_381
_PREFIX_MASKS = (2**24 - 1, 2**16 - 1)
_BLOCK_SCHEMA = "words array<array<int>>, documents array<struct<doc_id: bigint, words: array<int>>>"


class Vocabulary:
    """A BPE vocabulary that maps byte tokens to their ranks, which are also their token ids.

    Every single byte must be a token, and every longer token must merge two lower-ranked ones, as in BPE training.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= 2**_RANK_BITS
        ):
            raise ValueError(
                f"a vocabulary needs a rank for each of the 256 bytes, and ranks of {_RANK_BITS} bits"
            )
        self.ranks = ranks
        self.pattern = pattern
        self.size = max(ranks.values()) + 1

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in read_tokenizer(path).splitlines() if line)
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in lines}, pattern
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Tokenize each row of ``documents`` (doc_id, text) into doc_id and ``ids``, without special tokens.

        Null or empty text yields no token ids. When pairs of equal rank overlap, the leftmost is merged. Texts and
        words may have any length; the cost per word is its length times its number of distinct merges. Null and
        duplicate doc_ids are preserved, empty input returns no rows, and other columns are not read.
        """
        texts = select_texts(documents, "bigint(doc_id) AS doc_id")
        blocks = map_text_batches(
            texts,
            partial(
                _build_word_blocks, self.pattern, self._joinable_bytes(), BLOCK_BYTES
            ),
            _BLOCK_SCHEMA,
        )
        encoded_words = let(
            self._rank_maps(),
            lambda maps: F.transform("words", lambda word: self._ids_of(word, maps)),
        )

        def encode_document(ids_by_word: Column, document: Column) -> Column:
            ids = F.flatten(
                F.transform(
                    document["words"], lambda word_index: ids_by_word[word_index]
                )
            )
            return F.struct(document["doc_id"].alias("doc_id"), ids.alias("ids"))

        encoded_docs = let(
            encoded_words,
            lambda ids_by_word: F.transform(
                "documents", lambda doc: encode_document(ids_by_word, doc)
            ),
        )
        return blocks.select(F.inline(encoded_docs))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null and unknown ids are skipped, and a null array returns null."""
        pieces = [b""] * self.size
        for piece, rank in self.ranks.items():
            pieces[rank] = piece
        return _concat_token_bytes(ids, pieces)

    def as_uint32(self, ids: Column | str) -> Column:
        """Serialize this vocabulary's token ids as little-endian uint32, the format that trainers read."""
        return _concat_token_bytes(
            ids, [token_id.to_bytes(4, "little") for token_id in range(self.size)]
        )

    def _joinable_bytes(self) -> np.ndarray:
        """Return a 256x256 boolean matrix of the byte pairs that are adjacent in at least one token."""
        joinable = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.ranks for pair in pairwise(piece)}:
            joinable[pair] = True
        return joinable

    def _ids_of(self, word: Column, rank_maps: Column) -> Column:
        """Encode a word as token ids by applying its candidate merges in rank order."""
        symbol_by_rank = {
            rank: _token_to_symbol(piece, rank) for piece, rank in self.ranks.items()
        }
        merges = {
            rank: self._halves_of(piece)
            for piece, rank in self.ranks.items()
            if len(piece) > 1
        }
        pairs = _lookup_array(
            {
                rank: symbol_by_rank[left] + symbol_by_rank[right]
                for rank, (left, right) in merges.items()
            },
            "string",
        )
        symbols = _lookup_array(symbol_by_rank, "string")
        byte_symbols = _lookup_array({byte: chr(byte) for byte in range(256)}, "string")
        ids = _lookup_array(
            {ord(symbol): rank for rank, symbol in symbol_by_rank.items()}, "int"
        )

        def apply_merge(acc: Column, rank: Column) -> Column:
            return F.replace(acc, pairs[rank], symbols[rank])

        unmerged = F.array_join(
            F.transform(word, lambda window: byte_symbols[window.bitwiseAND(255)]), ""
        )
        merged = F.aggregate(
            _candidate_merge_ranks(word, rank_maps), unmerged, apply_merge
        )
        return F.transform(F.split(merged, ""), lambda symbol: ids[F.ascii(symbol)])

    def _rank_maps(self) -> Column:
        """Build a lookup from byte window to ranks, sharded into small maps because Spark scans maps linearly.

        A word that contains a token contains all of its windows, so each token is indexed only under its rarest window.
        A window's entry also includes the entries of its prefixes, under which shorter tokens are indexed.
        """
        windows_by_rank = {
            rank: _extract_byte_windows(piece)
            for piece, rank in self.ranks.items()
            if len(piece) > 1
        }
        window_counts = Counter(
            window for windows in windows_by_rank.values() for window in windows
        )
        ranks_by_window = defaultdict(set)
        for rank, windows in windows_by_rank.items():
            ranks_by_window[min(windows, key=window_counts.get)].add(rank)
        maps = [{} for _ in range(_MAP_COUNT)]
        for window, ranks in ranks_by_window.items():
            prefix_ranks = (
                ranks_by_window.get(window & mask, ()) for mask in _PREFIX_MASKS
            )
            maps[window % _MAP_COUNT][window] = sorted(ranks.union(*prefix_ranks))
        nullable_maps = [entries or None for entries in maps]
        return _foldable_literal(nullable_maps, "array<map<string, array<int>>>").cast(
            "array<map<int, array<int>>>"
        )

    def _halves_of(self, piece: bytes) -> list[int]:
        """Recover the ranks of a token's merge pair by replaying lower-ranked merges, as rank files omit the pairs."""
        parts = [piece[pos : pos + 1] for pos in range(len(piece))]
        piece_rank = self.ranks[piece]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, piece_rank)
                for left, right in pairwise(parts)
            ]
            pos = ranks.index(min(ranks))
            if ranks[pos] >= piece_rank:
                raise ValueError(
                    f"{piece!r} is not the merge of two pieces that rank before it"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [self.ranks[part] for part in parts]


def _token_to_symbol(piece: bytes, rank: int) -> str:
    """Map a token to one character. Bytes map to themselves and early merges follow, to keep the accumulator small."""
    code_point = piece[0] if len(piece) == 1 else 256 + rank
    return chr(
        code_point if code_point < _SURROGATES.start else code_point + len(_SURROGATES)
    )


def _extract_byte_windows(piece: bytes) -> list[int]:
    padded = piece.ljust(WINDOW_BYTES, b"\0")
    starts = range(len(padded) - WINDOW_BYTES + 1)
    return [
        int.from_bytes(padded[start : start + WINDOW_BYTES], "little", signed=True)
        for start in starts
    ]


def _candidate_merge_ranks(word: Column, rank_maps: Column) -> Column:
    """Return a sorted superset of the ranks of all multi-byte tokens that occur in the word."""

    def look_up_ranks(window: Column) -> Column:
        keys = [window, *(window.bitwiseAND(mask) for mask in _PREFIX_MASKS)]
        return F.coalesce(
            *(rank_maps[F.pmod(key, _MAP_COUNT)][key] for key in keys),
            F.array().cast("array<int>"),
        )

    ranks = F.flatten(F.transform(word, look_up_ranks))
    return F.sort_array(
        F.when(F.size(word) > LONG_WORD_BYTES, F.array_distinct(ranks)).otherwise(ranks)
    )


def _build_word_blocks(
    pattern: str, joinable: np.ndarray, block_bytes: int, batches: Batches
) -> Batches:
    """Yield one row per block of texts: its distinct ``words``, and its ``documents`` as indices into those words."""
    for block in coalesce_batches(batches, block_bytes):
        words, word_indices = dictionary_encode_words(block["text"], pattern, joinable)
        documents = pa.StructArray.from_arrays(
            [block["doc_id"], word_indices], ["doc_id", "words"]
        )
        yield pa.record_batch(
            [to_list_array(items, [len(items)]) for items in (words, documents)],
            ["words", "documents"],
        )


def _concat_token_bytes(ids: Column | str, pieces: Sequence[bytes]) -> Column:
    """Concatenate the bytes of each token. Only strings join in linear time, and the casts preserve arbitrary bytes."""
    lookup = _foldable_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    ).cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup, token_id)), ""
    ).cast("binary")


def _lookup_array(values: Mapping[int, str | int], kind: str) -> Column:
    """Build a constant array with each value at the index given by its key."""
    return _foldable_literal(
        [values.get(index) for index in range(max(values, default=0) + 1)],
        f"array<{kind}>",
    )


def _foldable_literal(value: list, kind: str) -> Column:
    """Build an expression that constant-folds to one literal; ``lit`` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), kind)
