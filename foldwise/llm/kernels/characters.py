"""A character-level language model that scores batches of n-grams using hashed counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from foldwise.llm.kernels.text import to_code_points

NGRAM_ORDER = 5
WORD_START = " " * (NGRAM_ORDER - 1)
UNSEEN_PROBABILITY = 1e-4
_HASH_MULTIPLIERS = np.array(
    [pow(0x9E3779B97F4A7C15, power + 1, 2**64) for power in range(NGRAM_ORDER)],
    np.uint64,
)


@dataclass(frozen=True)
class CharacterModel:
    """A within-word n-gram model with Witten-Bell (1991) interpolation. A space marks the end of a word.

    ``look_up`` maps the hash of an n-gram of any order to three counts: its frequency, the total frequency of its
    continuations, and the number of distinct continuations.
    """

    look_up: Callable[[np.ndarray], np.ndarray]

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return -log P(last code point | preceding ones) for each row of ``NGRAM_ORDER`` code points."""
        _, unique_indices, inverse_indices = np.unique(
            hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        distinct = ngrams[unique_indices]
        counts = self.look_up(
            np.hstack(
                [_hash_suffixes(distinct)[:, 1:], _hash_suffixes(distinct[:, :-1])]
            )
        )
        probability = np.full(len(distinct), UNSEEN_PROBABILITY)
        for order in range(NGRAM_ORDER):
            frequency, (_, total, num_types) = (
                counts[:, order, 0],
                counts[:, NGRAM_ORDER + order].T,
            )
            np.divide(
                frequency + num_types * probability,
                total + num_types,
                out=probability,
                where=num_types > 0,
            )
        return -np.log(probability)[inverse_indices]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points, ignoring leading zeros."""
    return ngrams[:, ::-1] @ _HASH_MULTIPLIERS[: ngrams.shape[1]]


def hash_ngram_strings(ngrams: Sequence[str]) -> np.ndarray:
    return hash_ngrams(
        to_code_points(
            "".join(ngram.rjust(NGRAM_ORDER, "\0") for ngram in ngrams)
        ).reshape(-1, NGRAM_ORDER)
    )


def _hash_suffixes(ngrams: np.ndarray) -> np.ndarray:
    """Hash every suffix of each row, from the empty suffix to the full row."""
    return np.pad(
        ngrams[:, ::-1] * _HASH_MULTIPLIERS[: ngrams.shape[1]], [(0, 0), (1, 0)]
    ).cumsum(axis=1)
