"""Noisy-OR text classifier over words and stems, in which any term can independently trigger a positive label.

Unlike a sum over all words, this lets a single term decide the result regardless of text length. There are three term
types: a whole word ("idiot "), a prefix of a longer word ("idiot"), and a prefix shared by several distinct words in
the text ("idiot+"). The last distinguishes a text about a topic from one that contains a similar word by chance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.llm.kernels.text import lookup_vocabulary_indices, split_words

STEM_CHARS = (3, 5, 7)
_MULTI_OCCURRENCE_MARKER = "+"
# Penalty subtracted from each term's expected count in each EM iteration. It prunes terms that only co-occur with
# stronger predictors; the final unpenalized iterations then restore the strengths of the remaining terms.
SPARSITY_SCHEDULE = (0.5,) * 40 + (0.0,) * 10
_MAX_STRENGTH = 0.999


def extract_distinct_terms(
    texts: list[str], vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (``vocabulary``, if given) and the distinct (text index, term index) pairs as two arrays."""
    words, text_indices = split_words(texts)
    encoded = words.dictionary_encode()
    forms = _extract_word_forms(encoded.dictionary)
    terms = (
        pa.concat_arrays(forms).drop_null().unique()
        if vocabulary is None
        else vocabulary
    )
    term_indices = lookup_vocabulary_indices(pa.concat_arrays(forms), terms).reshape(
        len(forms), -1
    )
    word_indices = np.asarray(encoded.indices)
    has_term = (term_indices >= 0).any(axis=0)[word_indices]
    rows, word_indices, _ = _count_pairs(text_indices[has_term], word_indices[has_term])
    form_indices, pair_indices = np.nonzero(term_indices[:, word_indices] >= 0)
    rows, term_indices, word_counts = _count_pairs(
        rows[pair_indices], term_indices[form_indices, word_indices[pair_indices]]
    )
    requires_multiple = np.asarray(pc.ends_with(terms, _MULTI_OCCURRENCE_MARKER))
    is_present = (word_counts > 1) | ~requires_multiple[term_indices]
    return terms, rows[is_present], term_indices[is_present]


def _extract_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return one array per term type and stem length, aligned with ``words`` and null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, end), pc.utf8_slice_codeunits(words, 0, end), None
        )
        for end in STEM_CHARS
    ]
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return [
        whole_words,
        *stems,
        *(
            pc.binary_join_element_wise(stem, "", _MULTI_OCCURRENCE_MARKER)
            for stem in stems
        ),
    ]


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel arrays of 32-bit integers, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return *np.divmod(pairs, 2**32), counts


@dataclass(frozen=True)
class NoisyOr:
    """A fitted noisy-OR model.

    ``strengths`` holds the probability that each term triggers a positive label. ``leak`` is the probability of a
    positive label when none of the terms is present.
    """

    terms: pa.Array
    strengths: np.ndarray
    leak: float

    def score(self, texts: list[str]) -> np.ndarray:
        _, rows, term_indices = extract_distinct_terms(texts, self.terms)
        return _predict_probabilities(
            self.strengths, self.leak, rows, term_indices, len(texts)
        )


def fit_noisy_or(
    terms: pa.Array, doc_freqs: np.ndarray, num_texts: int, positives: pa.ListArray
) -> NoisyOr:
    """Fit by expectation-maximization (EM), attributing each positive text to its terms in proportion to strength.

    ``doc_freqs`` counts how many of the ``num_texts`` texts contain each term. Only the positive texts are needed,
    passed in ``positives`` as lists of term indices.
    """
    rows = np.asarray(pc.list_parent_indices(positives))
    term_indices = np.asarray(positives.flatten())
    strengths, leak = np.full(len(terms), 0.5), 0.5
    for penalty in SPARSITY_SCHEDULE:
        inverse_probs = 1 / _predict_probabilities(
            strengths, leak, rows, term_indices, len(positives)
        )
        expected_counts = strengths * np.bincount(
            term_indices, inverse_probs[rows], len(terms)
        )
        strengths = np.clip((expected_counts - penalty) / doc_freqs, 0, _MAX_STRENGTH)
        leak = (leak * inverse_probs.sum() + 1) / (num_texts + 2)
    return NoisyOr(terms.filter(strengths > 0), strengths[strengths > 0], leak)


def _predict_probabilities(
    strengths: np.ndarray,
    leak: float,
    rows: np.ndarray,
    term_indices: np.ndarray,
    num_texts: int,
) -> np.ndarray:
    return -np.expm1(
        np.log1p(-leak)
        + np.bincount(rows, np.log1p(-strengths)[term_indices], num_texts)
    )
