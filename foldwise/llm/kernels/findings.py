"""Candidate credential detection and feature extraction for the secret classifier."""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise

MIN_DICTIONARY_CHARS = 4
MAX_DICTIONARY_CHARS = 16
SHAPE_FEATURES = (
    "length",
    "entropy",
    "digit_share",
    "capital_share",
    "symbol_share",
    "class_transitions",
    "neighbour_transitions",
    "dictionary_coverage",
)
# Substrings commonly found in credential names.
CREDENTIAL_STEMS = "pass|pwd|secret|token|key|auth|credential"

_LONG_TOKEN = re.compile(r"[A-Za-z0-9_+/-]{16,}={0,2}")
_ASSIGNED_VALUE = re.compile(r"""[:=][ \t]{0,3}["']?([^\s"',;]{8,})""")
_URL = re.compile(r"""://[^\s"'<>]+""")
# Captures the password or, if there is none, the username, which is then often a token.
_URL_LOGIN = re.compile(r"://(?:[^/:]*:)?([^/]+)@")
_URL_VALUE = re.compile(r"[?&;#][^?&;#=]+=([^&;#]+)")
_CREDENTIAL_KEY = re.compile(rf"(?:{CREDENTIAL_STEMS})\w*\W*$", re.IGNORECASE)
_KEY_CONTEXT_CHARS = 32
_LETTERS = re.compile(rf"[^\W\d_]{{{MIN_DICTIONARY_CHARS},}}")
_LINE_END = re.compile(r"[ \t\r]*(?:#|$)", re.MULTILINE)


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping spans of URL credentials, URL query values, assigned values and long key-like tokens.

    This favours recall. Most candidates are false positives, which the classifier is expected to filter out.
    """
    spans = [
        match.span(1)
        for match in _ASSIGNED_VALUE.finditer(text)
        if _is_assignment(match)
    ]
    for token in _LONG_TOKEN.finditer(text):
        start = token.start() + 2 * text.endswith("://", 0, token.start() + 2)
        if not _is_word(text[start : token.end()]):
            spans.append((start, token.end()))
    for url in _URL.finditer(text):
        spans += [
            match.span(1)
            for pattern in (_URL_LOGIN, _URL_VALUE)
            for match in pattern.finditer(text, *url.span())
        ]
    prev_end = 0
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if end > prev_end:
            yield max(start, prev_end), end
            prev_end = end


def iter_candidate_words(candidate: str) -> Iterator[tuple[int, str]]:
    """Yield the offset and lowercase text of each substring that could be a dictionary word, from left to right."""
    for match in _LETTERS.finditer(candidate.lower()):
        for start in range(*match.span()):
            for end in range(
                start + MIN_DICTIONARY_CHARS,
                min(start + MAX_DICTIONARY_CHARS, match.end()) + 1,
            ):
                yield start, match.string[start:end]


def extract_shape_features(candidate: str, dictionary: Container[str]) -> list[float]:
    """Compute ``SHAPE_FEATURES``. Random keys have many class transitions, few sequential characters and few words."""
    length = max(len(candidate), 1)
    classes = list(map(_classify_character, candidate))
    num_pairs = max(length - 1, 1)
    return [
        len(candidate),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(candidate).values()
        ),
        *(
            classes.count(char_class) / length
            for char_class in ("digit", "capital", "symbol")
        ),
        sum(first != second for first, second in pairwise(classes)) / num_pairs,
        sum(abs(ord(first) - ord(second)) <= 1 for first, second in pairwise(candidate))
        / num_pairs,
        _count_dictionary_chars(candidate, dictionary) / length,
    ]


def _is_assignment(match: re.Match) -> bool:
    """Check that a match is an assignment, not a URL scheme or a prose colon followed by a plain word and more text."""
    text, operator_pos = match.string, match.start()
    if text.startswith("://", operator_pos):
        return False
    if (
        text[operator_pos] == "="
        or text[match.start(1) - 1] in "\"'"
        or not _is_word(match[1])
    ):
        return True
    ends_line = match[1][-1].isalpha() and _LINE_END.match(text, match.end())
    return bool(
        ends_line
        or _CREDENTIAL_KEY.search(
            text, max(operator_pos - _KEY_CONTEXT_CHARS, 0), operator_pos
        )
    )


def _is_word(candidate: str) -> bool:
    return candidate.rstrip(".!?").replace("-", "").isalpha() and (
        candidate[1:].islower() or candidate.isupper()
    )


def _classify_character(character: str) -> str:
    if character.isalpha():
        return "capital" if character.isupper() else "letter"
    return "digit" if character.isdigit() else "symbol"


def _count_dictionary_chars(candidate: str, dictionary: Container[str]) -> int:
    """Count the characters covered by at least one dictionary word."""
    num_covered = covered_end = 0
    for start, word in iter_candidate_words(candidate):
        if word in dictionary and start + len(word) > covered_end:
            num_covered = num_covered + start + len(word) - max(start, covered_end)
            covered_end = start + len(word)
    return num_covered
