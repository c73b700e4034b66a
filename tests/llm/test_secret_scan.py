"""Tests for secret detection and guess-cost estimation. All credentials are fake."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import guess_cost
from reviewlake.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, collect_dicts

ACCESS_KEY = "AKIA" + "MADEUP0" * 2 + "42"
DIGEST = "9f3a07c1be54d2860ab7e91c"
CASES = {
    f"😀 {ACCESS_KEY} {ACCESS_KEY[:-1]}": [("access", ACCESS_KEY)],
    f"{DIGEST} {DIGEST[1:]} {DIGEST.upper()}": [("hex", DIGEST)],
    f'"Api_Key" : "{DIGEST}"': [
        ("assign", f'Api_Key" : "{DIGEST}'),
        ("hex", DIGEST),
        ("strong", DIGEST),
    ],
    "passwd=qwert": [("weak", "qwert")],
    "my password is Summer2019!": [("weak", "Summer2019!")],
    "db_pwd: 'x7#Lq zR9$vK2w'": [("strong", "x7#Lq zR9$vK2w")],
    "postgres://app:dr4gon123@db.example/shop": [("weak", "dr4gon123")],
    "login --password 1qaz2wsx --verbose": [("weak", "1qaz2wsx")],
    "Authorization: Bearer k3Jx9QpZr7Tm2Vb8": [("strong", "k3Jx9QpZr7Tm2Vb8")],
    "pwd = your_password_here": [],
    "pwd: ******** or pwd: xxxxxxxx or pwd=${DB_PASSWORD} or pwd = getenv('A')": [],
    "The password is required, and the token is something else.": [],
    "ſecret=abcdefgh compass: 270north": [],
}


def get_segment_patterns(value: str) -> list[tuple[str, str]]:
    return [
        (s.pattern, value[s.start : s.end])
        for s in guess_cost.find_min_cost_segments(value)
    ]


@pytest.mark.parametrize("text", CASES)
def test_find_secrets_returns_expected_spans(text):
    assert [(s.kind, text[s.start : s.end]) for s in find_secrets(text)] == CASES[text]


def test_each_pattern_is_recognised():
    assert get_segment_patterns("P@ssw0rd1984-02-29zxcvbnmké9ké9ké9Jq") == [
        ("word", "P@ssw0rd"),
        ("date", "1984-02-29"),
        ("walk", "zxcvbnm"),
        ("repeat", "ké9ké9ké9"),
        ("brute", "Jq"),
    ]
    assert get_segment_patterns("") == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["love", "2001", "asdf", "a", "Z", "7", "!"]), max_size=6)
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)

    @cache
    def compute_min_cost(start: int) -> float:
        candidates = [
            (s.end, s.bits) for s in guess_cost.match_patterns_at(value, start)
        ]
        for end in range(start + 1, len(value) + 1):
            candidates.append(
                (end, sum(map(guess_cost.character_bits, value[start:end])))
            )
        costs = (
            guess_cost.SEGMENT_BITS + bits + compute_min_cost(end)
            for end, bits in candidates
        )
        return min(costs, default=0)

    assert "".join(text for _, text in get_segment_patterns(value)) == value
    assert guess_cost.total_bits(
        guess_cost.find_min_cost_segments(value)
    ) == pytest.approx(compute_min_cost(0))


def test_scan_secrets_matches_find_secrets(spark):
    rows = [*enumerate(CASES), *EDGE_CASE_DOCUMENTS, (99, "token=" + "aB3" * 2_000)]
    actual_rows = collect_dicts(scan_secrets(create_documents_df(spark, rows)))
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        assert row["secrets"] == [
            secret._asdict() for secret in find_secrets(row["text"] or "")
        ]
