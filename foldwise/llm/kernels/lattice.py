"""Deobfuscate leetspeak, inserted spacing and repeated characters with noisy-channel decoding.

Each character in a suspicious span can decode to itself, to a look-alike letter, or to nothing. The Viterbi algorithm
finds the decoding that minimizes the channel cost plus the character language model cost. Costs are negative natural
log probabilities. The search is exact and vectorized across all spans in a batch.
"""

from collections.abc import Sequence
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import regex

from foldwise.llm.kernels.characters import NGRAM_ORDER, CharacterModel, hash_ngrams
from foldwise.llm.kernels.text import (
    SPACE,
    character_class,
    normalize_text,
    from_code_points,
    concat_ranges,
    find_true_runs,
    to_code_points,
)

# Maps each digit or symbol to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Characters other than spaces that are inserted between letters to break up a word.
SEPARATOR_CHARS = ".-_*\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
# Channel costs within a suspicious span, in order: replacing a symbol with a letter, keeping a symbol, keeping a
# separator as a word break, dropping a doubled letter, and dropping a separator or a character of a longer run.
LOOK_ALIKE_COST = 0.7
LITERAL_SYMBOL_COST = 7.0
WORD_BREAK_COST = 3.0
DOUBLING_COST = 5.0
PADDING_COST = 0.1
# A span whose best decoding exceeds this cost per character is assumed to be a hash or a name and is left unchanged.
MAX_COST_PER_CHARACTER = 4.0
# No word repeats a letter more times in a row than this, so the rest of a run is treated as padding.
MAX_RUN_LENGTH = 3
# Longer spans are split and decoded as words of at most this many characters.
MAX_WORD_LENGTH = 1024
# Limits on the number of spans and transitions held in memory at once.
SPAN_BITS = 16
MAX_TRANSITIONS = 2**21

WORD_ENDS = frozenset([*LOOK_ALIKES, *SEPARATOR_CHARS, " "])
_SPAN_TERMINATOR = "\n"
_LETTER = r"[\p{L}\p{M}]"
_SYMBOL = f"[{regex.escape(''.join(LOOK_ALIKES) + SEPARATOR_CHARS)}]"


def deobfuscate_texts(texts: Sequence[str], model: CharacterModel) -> list[str]:
    """Case-fold the texts and replace each suspicious span with its best decoding."""
    normalized = [normalize_text(text) for text in texts]
    delimiter = f" {_SPAN_TERMINATOR} "
    joined, offsets = delimiter.join([*normalized, ""]), np.cumsum(
        [0, *(len(text) + len(delimiter) for text in normalized)]
    )
    starts, ends = _split_long_spans(*find_suspicious_spans(joined))
    parts = [
        joined[start:end]
        for start, end in pairwise(
            [0, *np.column_stack([starts, ends]).ravel().tolist(), None]
        )
    ]
    spans = list(dict.fromkeys(parts[1::2]))
    decodings = chain.from_iterable(
        decode_spans(batch, model) for batch in batched(spans, 2**SPAN_BITS)
    )
    replacements = {
        span: decoded if cost <= MAX_COST_PER_CHARACTER * (len(span) + 1) else span
        for span, (cost, decoded) in zip(spans, decodings)
    }
    parts[1::2] = map(replacements.get, parts[1::2])
    offset_shifts = np.cumsum(
        np.fromiter(map(len, parts[1::2]), np.int64) - (ends - starts)
    )
    restored, offsets = (
        "".join(parts),
        offsets + np.append(0, offset_shifts)[np.searchsorted(starts, offsets)],
    )
    return [
        restored[start : end - len(delimiter)]
        for start, end in pairwise(offsets.tolist())
    ]


def decode_spans(
    spans: Sequence[str], model: CharacterModel
) -> list[tuple[float, str]]:
    """Return the cost and text of each span's best decoding. Tie-breaking does not depend on the rest of the batch."""
    lattice = _Lattice(spans)
    if (steps := lattice.unrolled()) is None:
        return decode_spans(spans[: len(spans) // 2], model) + decode_spans(
            spans[len(spans) // 2 :], model
        )
    ngrams = np.concatenate([step.grams for step in steps])
    model_costs = np.split(
        model.costs(ngrams), np.cumsum([len(step.grams) for step in steps])
    )

    state_costs = np.zeros(len(spans))
    total_costs = lattice.padding.copy()
    backpointers = []
    for step, model_cost in zip(steps, model_costs):
        path_costs = state_costs[step.sources] + lattice.costs[step.choices]
        path_costs[step.is_scored] += model_cost
        state_costs = np.minimum.reduceat(path_costs, step.firsts)
        best_paths = np.flatnonzero(
            path_costs
            == np.repeat(state_costs, np.diff(step.firsts, append=len(path_costs)))
        )
        backpointers.append(best_paths[best_paths.searchsorted(step.firsts)])
        total_costs[step.owners[step.finals]] += state_costs[step.finals]

    code_points = np.zeros(len(lattice.kinds), np.uint32)
    states = np.empty(0, np.intp)
    for position, step in reversed(list(enumerate(steps))):
        states = np.append(states, step.finals)
        transitions = backpointers[position][states]
        code_points[lattice.starts[step.owners[states]] + position] = lattice.readings[
            step.choices[transitions]
        ]
        states = step.sources[transitions]
    return list(
        zip(
            total_costs.tolist(),
            from_code_points(code_points[code_points > 0]).split(_SPAN_TERMINATOR),
        )
    )


def get_substitution_candidates(
    char: str, position_in_run: int, run_length: int
) -> list[tuple[str, float]]:
    """Return the possible decodings of a character with their channel costs."""
    candidates = [(letter, LOOK_ALIKE_COST) for letter in LOOK_ALIKES.get(char, "")]
    if char in SEPARATOR_CHARS or char == " ":
        return [*candidates, (char, WORD_BREAK_COST), ("", PADDING_COST)]
    candidates.append((char, LITERAL_SYMBOL_COST if candidates else 0.0))
    return (
        [*candidates, ("", DOUBLING_COST if run_length == 2 else PADDING_COST)]
        if position_in_run
        else candidates
    )


class _ViterbiStep(NamedTuple):
    """Transitions for one character position of all spans. A state is a span index (``owners``) and an n-gram history.

    Each transition applies a substitution in ``choices`` to a state in ``sources``. They are sorted by target state,
    with group offsets in ``firsts``. ``grams`` holds the n-grams of scored transitions; ``finals`` states end a span.
    """

    sources: np.ndarray
    choices: np.ndarray
    is_scored: np.ndarray
    grams: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray
    finals: np.ndarray


class _Lattice:
    """A decoding lattice over concatenated, terminated spans. Characters with equal ``kinds`` share substitutions."""

    def __init__(self, spans: Sequence[str]):
        code_points = to_code_points(_SPAN_TERMINATOR.join([*spans, ""])).astype(
            np.int64
        )
        run_starts = np.flatnonzero(np.diff(code_points, prepend=-1))
        lengths = np.minimum(
            np.diff(run_starts, append=len(code_points)), MAX_RUN_LENGTH
        )
        indices = concat_ranges(run_starts, lengths)
        shape = (code_points.max() + 1, MAX_RUN_LENGTH, MAX_RUN_LENGTH + 1)
        char_features = (
            code_points[indices],
            indices - np.repeat(run_starts, lengths),
            np.repeat(lengths, lengths),
        )
        keys, self.kinds = np.unique(
            np.ravel_multi_index(char_features, shape), return_inverse=True
        )
        self.lengths = np.diff(
            np.flatnonzero(code_points[indices] == ord(_SPAN_TERMINATOR)), prepend=-1
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.padding = PADDING_COST * (
            np.fromiter(map(len, spans), np.int64) + 1 - self.lengths
        )

        candidates = [
            get_substitution_candidates(chr(code), *run)
            for code, *run in zip(*np.unravel_index(keys, shape))
        ]
        self.counts = np.array(list(map(len, candidates)))
        self.first_choices = np.cumsum(self.counts) - self.counts
        substitutions, costs = zip(*chain.from_iterable(candidates))
        self.readings = to_code_points("".join(char or "\0" for char in substitutions))
        self.costs = np.array(costs)
        ends_word = [
            char in WORD_ENDS or char == _SPAN_TERMINATOR for char in substitutions
        ]
        self.heard = np.where(ends_word, SPACE, self.readings)

    def unrolled(self) -> list[_ViterbiStep] | None:
        """Build all transitions, independent of costs. Return None if the batch is too large and must be split."""
        span_ids = np.arange(len(self.starts))
        steps = []
        num_transitions = 0
        histories = np.full((len(span_ids), NGRAM_ORDER - 1), SPACE, np.uint32)
        for position in range(self.lengths.max()):
            active_states = np.flatnonzero(self.lengths[span_ids] > position)
            kinds = self.kinds[self.starts[span_ids[active_states]] + position]
            counts = self.counts[kinds]
            num_transitions += counts.sum()
            if num_transitions > MAX_TRANSITIONS and len(self.starts) > 1:
                return None
            sources = np.repeat(active_states, counts)
            choices = concat_ranges(self.first_choices[kinds], counts)
            model_chars = self.heard[choices]
            span_ids = span_ids[sources]
            ngrams = np.column_stack([histories.take(sources, axis=0), model_chars])
            histories = np.where(
                model_chars[:, None] == 0, ngrams[:, :-1], ngrams[:, 1:]
            )
            histories[model_chars == SPACE] = SPACE
            is_scored = (model_chars != 0) & (
                (model_chars != SPACE) | (ngrams[:, -2] != SPACE)
            )

            state_keys = (
                span_ids.astype(np.uint64) << 64 - SPAN_BITS
                | hash_ngrams(histories) >> SPAN_BITS
            )
            order = np.argsort(state_keys, kind="stable")
            offsets = np.append(0, np.flatnonzero(np.diff(state_keys[order])) + 1)
            span_ids = span_ids[order[offsets]]
            histories = histories.take(order[offsets], axis=0)
            is_scored = is_scored[order]
            finals = np.flatnonzero(self.lengths[span_ids] == position + 1)
            scored_ngrams = ngrams.take(order[is_scored], axis=0)
            steps.append(
                _ViterbiStep(
                    sources[order],
                    choices[order],
                    is_scored,
                    scored_ngrams,
                    offsets,
                    span_ids,
                    finals,
                )
            )
        return steps


def _split_long_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunk_counts = (ends - starts - 1) // MAX_WORD_LENGTH + 1
    chunk_starts = np.repeat(starts, chunk_counts) + MAX_WORD_LENGTH * concat_ranges(
        0 * chunk_counts, chunk_counts
    )
    return chunk_starts, np.minimum(
        chunk_starts + MAX_WORD_LENGTH, np.repeat(ends, chunk_counts)
    )


def find_suspicious_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words that mix letters with digits or symbols, repeat a letter, or are spaced out.

    All other text is skipped, which keeps decoding cheap enough to run on a whole corpus.
    """
    code_points = to_code_points(f"{text}   ")
    is_letter = character_class(_LETTER).take(code_points)
    is_space = code_points == ord(" ")
    is_doubled = code_points == _lead(code_points)
    is_tripled = is_doubled & _lead(is_doubled)
    # A word can end in digits or up to two dollar signs. Other trailing symbols are punctuation, unless standalone.
    in_word = is_letter | character_class("[0-9]").take(code_points)
    in_word |= (code_points == ord("$")) & ~(
        is_tripled | _lag(is_tripled | _lag(is_tripled))
    )
    in_word |= (
        character_class("[@!]").take(code_points) & _lag(is_space) & _lead(is_space)
    )
    run_starts, symbol_ends = find_true_runs(
        character_class(_SYMBOL).take(code_points) & ~in_word
    )
    in_word[
        concat_ranges(run_starts, (symbol_ends - run_starts) * in_word[symbol_ends])
    ] = True
    starts, ends = find_true_runs(in_word)

    is_suspicious = (in_word & _lead(in_word) & (is_letter != _lead(is_letter))) | (
        is_letter & is_doubled
    )
    word_ids = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspicious), side="right") - 1
    )
    is_single_char = ends - starts == 1
    is_char_pair = is_single_char[:-1] & is_single_char[1:]
    gap_starts = ends[:-1][is_char_pair]
    gap_ends = starts[1:][is_char_pair]
    gaps = gap_ends - gap_starts
    is_char_pair[is_char_pair.copy()] = np.logical_and.reduceat(
        is_space[concat_ranges(gap_starts, gaps)], np.cumsum(gaps) - gaps
    )
    run_starts, run_ends = find_true_runs(is_char_pair)
    is_spaced_out = run_ends - run_starts >= 2
    return np.sort(starts[np.append(word_ids, run_starts[is_spaced_out])]), np.sort(
        ends[np.append(word_ids, run_ends[is_spaced_out])]
    )


def _lead(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1:], values[-1:]])


def _lag(values: np.ndarray) -> np.ndarray:
    """Shift values right by one with wraparound, so the text's trailing spaces also act as leading padding."""
    return np.concatenate([values[-1:], values[:-1]])
