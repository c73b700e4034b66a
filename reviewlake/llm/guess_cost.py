"""Estimate password strength from the minimum-cost segmentation into common patterns.

The model follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are in
bits (log2 of the number of guesses), so segment costs are additive.
"""

import re
from collections.abc import Iterator
from math import inf, log2
from typing import NamedTuple

# Common password words, in roughly descending order of frequency.
PASSWORD_WORDS = """
    password admin welcome letmein login love iloveyou dragon monkey master root pass secret hello
    football baseball soccer hockey sunshine princess shadow superman batman starwars freedom
    trustno whatever summer winter spring autumn flower angel tiger cookie cheese coffee orange
    purple silver golden computer internet guest user ninja hunter killer ranger michael jennifer
    jordan thomas daniel charlie jessica ashley london paris berlin correct horse battery staple
""".split()
# Words that appear in place of credentials in documentation, templates and error messages.
FILLER_WORDS = """
    your my the a an new old here change changeme me example sample dummy test placeholder redacted
    hidden masked none null nil empty blank true false yes no not required optional missing invalid
    incorrect wrong expired valid unknown undefined default string str value todo key token api
    insert enter replace set reset too short long
""".split()
# US keyboard rows, unshifted and shifted, padded to align the columns.
KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# Maps leetspeak substitutions back to letters.
LEET_TRANSLATION = str.maketrans("@4310$57", "aaeiosst")

MAX_PATTERN_LENGTH = 48
MAX_REPEAT_UNIT_LENGTH = 12
SEGMENT_BITS = log2(5)

_WORD_RANKS = {
    word: rank for rank, word in enumerate(PASSWORD_WORDS + FILLER_WORDS, start=2)
}
_WORD_PREFIXES = {word[:end] for word in _WORD_RANKS for end in range(1, len(word) + 1)}
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for shifted, layout in enumerate((KEYBOARD_ROWS, SHIFTED_ROWS))
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_FORMS = (
    (re.compile(_YEAR), log2(200)),
    (re.compile(rf"(?:{_DAY}{_MONTH}|{_MONTH}{_DAY})[0-9]{{2}}"), log2(366 * 100)),
    (re.compile(rf"{_YEAR}([-./]?){_MONTH}\1{_DAY}"), log2(366 * 200 * 4)),
    (re.compile(rf"{_DAY}([-./]?){_MONTH}\1{_YEAR}"), log2(366 * 200 * 4)),
    (re.compile(rf"{_MONTH}([-./]?){_DAY}\1{_YEAR}"), log2(366 * 200 * 4)),
)


class Segment(NamedTuple):
    """A span [start, end) matched as a `word`, `date`, `repeat`, `walk` or by `brute` force."""

    pattern: str
    start: int
    end: int
    bits: float


def find_min_cost_segments(password: str) -> list[Segment]:
    """Find the segmentation that needs the fewest guesses, using linear-time dynamic programming.

    `cost[i]` is the minimum cost of the first i characters. The best open brute-force segment is
    tracked separately, so it needs no length limit. Patterns longer than `MAX_PATTERN_LENGTH` are
    split into multiple segments.
    """
    cost = [0.0] + [inf] * len(password)
    backpointers: list[Segment | None] = [None] * len(cost)
    brute_start, brute_bits = 0, 0.0
    for start, character in enumerate(password):
        if cost[start] < cost[brute_start] + brute_bits:
            brute_start, brute_bits = start, 0.0
        brute_bits += character_bits(character)
        brute_segment = Segment("brute", brute_start, start + 1, brute_bits)
        for segment in (brute_segment, *match_patterns_at(password, start)):
            total = cost[segment.start] + SEGMENT_BITS + segment.bits
            if total < cost[segment.end]:
                cost[segment.end], backpointers[segment.end] = total, segment
    segments, end = [], len(password)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return segments[::-1]


def total_bits(segments: list[Segment]) -> float:
    """Sum the segment costs, including the per-segment cost of choosing a pattern."""
    return sum(SEGMENT_BITS + segment.bits for segment in segments)


def character_bits(character: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def match_patterns_at(password: str, start: int) -> Iterator[Segment]:
    """Yield every word, date, repeat and keyboard walk that begins at `start`."""
    ahead = password[start : start + MAX_PATTERN_LENGTH]
    matchers = {
        "word": _match_words,
        "date": _match_dates,
        "repeat": _match_repeats,
        "walk": _match_keyboard_walks,
    }
    for pattern, matcher in matchers.items():
        for length, bits in matcher(ahead):
            yield Segment(pattern, start, start + length, bits)


def _match_words(ahead: str) -> Iterator[tuple[int, float]]:
    for length in range(1, len(ahead) + 1):
        prefix = ahead[:length]
        word = prefix.lower().translate(LEET_TRANSLATION)
        if word not in _WORD_PREFIXES:
            return
        if word in _WORD_RANKS:
            num_uppercase = sum(map(str.isupper, prefix))
            case_bits = 1 if prefix.isupper() else num_uppercase
            num_substitutions = sum(
                normalized != raw for normalized, raw in zip(word, prefix.lower())
            )
            yield length, log2(_WORD_RANKS[word]) + case_bits + num_substitutions


def _match_dates(ahead: str) -> Iterator[tuple[int, float]]:
    for pattern, bits in _DATE_FORMS:
        if match := pattern.match(ahead):
            yield match.end(), bits


def _match_repeats(ahead: str) -> Iterator[tuple[int, float]]:
    for width in range(1, min(MAX_REPEAT_UNIT_LENGTH, len(ahead) // 2) + 1):
        unit = ahead[:width]
        if ahead.startswith(unit, width) and unit not in (unit + unit)[1:-1]:
            unit_bits = total_bits(find_min_cost_segments(unit)) - SEGMENT_BITS
            num_repeats = 1
            while ahead.startswith(unit, width * num_repeats):
                num_repeats += 1
                yield width * num_repeats, unit_bits + log2(num_repeats)


def _match_keyboard_walks(ahead: str) -> Iterator[tuple[int, float]]:
    bits = log2(len(_KEY_POSITIONS))
    prev_direction = None
    for length in range(2, len(ahead) + 1):
        prev_key = _KEY_POSITIONS.get(ahead[length - 2])
        curr_key = _KEY_POSITIONS.get(ahead[length - 1])
        direction = (
            prev_key
            and curr_key
            and (curr_key[0] - prev_key[0], curr_key[1] - prev_key[1])
        )
        if direction not in _ADJACENT_KEY_OFFSETS:
            return
        bits += log2(len(_ADJACENT_KEY_OFFSETS)) * (direction != prev_direction) + (
            prev_key[2] != curr_key[2]
        )
        prev_direction = direction
        if length >= 3:
            yield length, bits + log2(length - 2)
