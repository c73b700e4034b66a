"""Detect credentials in text using regex patterns and estimated guess cost.

The scan is map-only, with no shuffle. A single regex prefilter pass over each batch selects the
texts that could match any rule, and only those are checked against the individual rules.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.cluster import prepare_workers
from reviewlake.llm.documents import text_or_empty
from reviewlake.llm.guess_cost import (
    FILLER_WORDS,
    Segment,
    find_min_cost_segments,
    total_bits,
)

STRONG_BITS = 40
MIN_VALUE_LENGTH = 4


class SecretPattern(NamedTuple):
    """A regex whose matches are secrets if their last group has at least `shortest` characters."""

    pattern: re.Pattern
    shortest: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        shortest=6,
    ),
    "access": SecretPattern(re.compile("(AKIA[A-Z0-9]+)"), shortest=20),
    "hex": SecretPattern(re.compile("([0-9a-f]+)"), shortest=24),
}
SECRET_KINDS = (*SECRET_PATTERNS, "weak", "strong")

_CREDENTIAL_NAME_PATTERN = (
    r"(?:pass(?:word|wd|phrase|code)|secret|token|(?:api|access|private|secret)[_-]?key"
    r"|(?:\b|_)(?:pwd|pass|pin))"
)
_CREDENTIAL_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;&]*[^\s"',;&.)]))"""
# Config settings, command-line options and URLs with credentials, where the next token is a value.
_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?ai)(?:{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*|--{_CREDENTIAL_NAME_PATTERN} +){_CREDENTIAL_VALUE_PATTERN}"""
    r"|://[^\s/:@]*:([^\s/@]+)@"
)
# Mentions in prose, where the next token may be an ordinary word rather than a credential.
_MENTION_PATTERN = re.compile(
    rf"(?ai)(?:{_CREDENTIAL_NAME_PATTERN} (?:is|was):?|\bbearer) +{_CREDENTIAL_VALUE_PATTERN}"
)
_PREFILTER_PATTERN = (
    rf"""(?i:{_CREDENTIAL_NAME_PATTERN}(?:["']?[ \t]*[:=]| is| was)|--{_CREDENTIAL_NAME_PATTERN}|bearer )"""
    r"|://[^\s/:@]*:|AKIA|[0-9a-f]{24}"
)
_REFERENCE_PATTERN = re.compile(
    r"\$[{(].*|\$[A-Z_]+|<.*|\{.*|%\(.*|%\w+%|[A-Za-z_.]+[(\[].*"
)
_PLACEHOLDER_WORDS = {*FILLER_WORDS}
_CREDENTIAL_LABELS = {"password", "pass", "secret"}


class Secret(NamedTuple):
    """A secret at code points [start, end). `guess_bits` is set for `weak` and `strong` kinds."""

    kind: str
    start: int
    end: int
    guess_bits: float | None = None


def scan_secrets(docs: DataFrame, strong_bits: float = STRONG_BITS) -> DataFrame:
    """Add a `secrets` column of `Secret` spans, sorted by start and then in `SECRET_KINDS` order.

    `assign`, `access` and `hex` spans are full matches of `SECRET_PATTERNS`, leftmost and
    non-overlapping within a kind. In addition, every value in a credential context is segmented to
    estimate its guess cost. It is `strong` at or above `strong_bits` and `weak` otherwise.
    Placeholders such as `your_password_here` or `********` are excluded from these two kinds. Null
    and empty texts have no spans. Rows are scanned independently, including duplicates.
    """
    prepare_workers(docs.sparkSession)
    fields = zip(Secret._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
    spans_type = pa.list_(pa.struct(list(fields)))

    @F.arrow_udf("array<struct<kind string, start long, end long, guess_bits double>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
        ).to_pylist()
        secrets = [
            find_secrets(text, strong_bits) if text else [] for text in candidates
        ]
        return pa.array(secrets, spans_type)

    return docs.withColumn("secrets", scan_batch(F.make_valid_utf8(text_or_empty())))


def find_secrets(text: str, strong_bits: float = STRONG_BITS) -> list[Secret]:
    """Return the secret spans in a single text."""
    secrets = [
        Secret(kind, *match.span())
        for kind, rule in SECRET_PATTERNS.items()
        for match in rule.pattern.finditer(text)
        if len(match[match.lastindex]) >= rule.shortest
    ]
    for start, end, bits in set(_find_credential_values(text)):
        secrets.append(
            Secret("strong" if bits >= strong_bits else "weak", start, end, bits)
        )
    return sorted(
        secrets,
        key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind), secret.end),
    )


def _find_credential_values(text: str) -> Iterator[tuple[int, int, float]]:
    for pattern in (_ASSIGNMENT_PATTERN, _MENTION_PATTERN):
        for match in pattern.finditer(text):
            value = match[match.lastindex]
            if len(value) < MIN_VALUE_LENGTH or _REFERENCE_PATTERN.fullmatch(value):
                continue
            segments = find_min_cost_segments(value)
            is_prose = pattern is _MENTION_PATTERN and _is_plain_word(value, segments)
            if not is_prose and not _is_placeholder(value, segments):
                yield *match.span(match.lastindex), total_bits(segments)


def _is_plain_word(value: str, segments: list[Segment]) -> bool:
    """Return whether a value is alphabetic and not fully covered by known password patterns."""
    return value.isalpha() and any(segment.pattern == "brute" for segment in segments)


def _is_placeholder(value: str, segments: list[Segment]) -> bool:
    """Return whether a value is only mask characters and filler words, ignoring credential labels."""
    parts = {
        value[segment.start : segment.end].lower().strip("_- ") for segment in segments
    }
    content = parts - _CREDENTIAL_LABELS - {""}
    is_filler = all(
        part in _PLACEHOLDER_WORDS or not part.strip("x*.#•") for part in content
    )
    return is_filler and (bool(content) or not parts & _CREDENTIAL_LABELS)
