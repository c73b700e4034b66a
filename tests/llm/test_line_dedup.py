"""Test that winnowing-based line deduplication matches a brute-force comparison of all windows."""

from collections import defaultdict
from random import Random

import pytest

from reviewlake.llm import cluster
from reviewlake.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_distinct_documents,
    prose,
    collect_dicts,
)
from tests.support import get_physical_plan, settings


def dedup_lines_brute_force(rows, min_run: int) -> dict:
    seen, deduped = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        lines = text.split("\n")
        stripped_lines = [
            (i, line.strip(" \t\r\x0b\x0c")) for i, line in enumerate(lines)
        ]
        nonblank_indices = [i for i, line in stripped_lines if line]
        duplicate_indices = set()
        for start in range(len(nonblank_indices) - min_run + 1):
            window = tuple(
                stripped_lines[i][1] for i in nonblank_indices[start : start + min_run]
            )
            if window in seen:
                duplicate_indices.update(nonblank_indices[start : start + min_run])
            seen.add(window)
        for first, second in zip(nonblank_indices, nonblank_indices[1:]):
            if {first, second} <= duplicate_indices:
                duplicate_indices.update(range(first, second))
        deduped[doc_id, text] = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return deduped


def test_removes_duplicate_runs_and_keeps_shorter_matches(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a \n\nb\r\nc\nd\n\ny"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr\nb\nz\nc"),
    ]
    actual = collect_dicts(
        dedup_lines(create_documents_df(spark, rows)).orderBy("doc_id")
    )
    assert [
        (r["deduped_text"], r["n_removed_lines"], r["removed_runs"]) for r in actual
    ] == [
        ("a\nb\nc\nd", 0, []),
        ("x\n\ny", 5, [{"first": 1, "last": 5}]),
        ("a\nb\nz\nc\nd", 0, []),
        ("p\nq\nr", 6, [{"first": 3, "last": 8}]),
    ]


def test_falls_back_to_shuffle_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = dedup_lines(
            create_documents_df(spark, [(None, "a\nb\nc"), (1, "a\nb\nc\nd")])
        )
        assert "Broadcast" not in get_physical_plan(result)
        assert dict(result.select("doc_id", "deduped_text").collect()) == {
            None: "a\nb\nc",
            1: "d",
        }


@pytest.mark.parametrize("min_run", [1, 4])
def test_matches_brute_force_on_random_lines(spark, min_run):
    rng = Random(min_run)
    lines = ["", " ", "hot", "hot", "hot ", *"abcde"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(80)]
    rows += EDGE_CASE_DOCUMENTS
    expected = dedup_lines_brute_force(rows, min_run)
    actual = collect_dicts(
        dedup_lines(create_documents_df(spark, rows).repartition(3), min_run)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row["deduped_text"] == expected[row["doc_id"], row["text"] or ""]


def dedup_lines_all_run_lengths(rows) -> dict:
    """Return each document's non-blank lines after brute-force deduplication at every run length."""
    lines_by_doc = {}
    occurrences_by_run = defaultdict(list)
    for doc in sort_distinct_documents(rows):
        lines = [
            line for raw in doc[1].split("\n") if (line := raw.strip(" \t\r\x0b\x0c"))
        ]
        lines_by_doc[doc] = dict(enumerate(lines))
        for start in range(len(lines)):
            for end in range(start, len(lines)):
                occurrences_by_run[tuple(lines[start : end + 1])].append((doc, start))
    for run, occurrences in occurrences_by_run.items():
        n_chars = sum(map(len, run))
        if (
            len(run) >= 3
            or n_chars >= 20
            or (len(run) == 1 and n_chars > 3 and len(occurrences) >= 5)
        ):
            for doc, start in occurrences[1:]:
                for i in range(start, start + len(run)):
                    lines_by_doc[doc].pop(i, None)
    return {doc: list(lines.values()) for doc, lines in lines_by_doc.items()}


def test_removes_long_or_frequent_duplicates_of_one_or_two_lines(spark):
    paragraph = prose(1, 60)
    line_pair = "Opening hours\nMonday to Friday"
    cases = [
        (paragraph, paragraph),
        (paragraph, ""),
        (f"new\n{paragraph}\nend", "new\nend"),
        (f"{paragraph}\nend\nmore", "more"),
        (line_pair, line_pair),
        (f"x\n{line_pair}", "x"),
        ("Opening hours\ny", "Opening hours\ny"),
        ("Share this\n0\n---", "Share this\n0\n---"),
        *[(f"Share this\n{n}\n---", f"{n}\n---") for n in range(1, 5)],
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    actual = collect_dicts(
        dedup_lines(create_documents_df(spark, rows + [rows[6]] * 5))
    )
    assert len(actual) == len(rows) + 5
    assert [row["deduped_text"] for row in actual] == [
        cases[row["doc_id"]][1] for row in actual
    ]


def test_matches_brute_force_on_mixed_length_lines(spark):
    rng = Random(0)
    lines = [str(n).ljust(rng.choice([3, 4, 9, 10, 19, 20]), "x") for n in range(300)]
    weights = [(n + 1) ** -1.3 for n in range(300)]
    rows = [(n, "\n".join(rng.choices(lines, weights, k=n % 12))) for n in range(150)]
    actual = collect_dicts(dedup_lines(create_documents_df(spark, rows).repartition(3)))
    deduped_lines = {
        (row["doc_id"], row["text"]): row["deduped_text"].split() for row in actual
    }
    assert deduped_lines == dedup_lines_all_run_lengths(rows)
