"""Test suffix arrays against a naive sort and substring deduplication against brute force."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import substring_dedup
from reviewlake.llm.arrays import lengths_to_offsets
from reviewlake.llm.substring_dedup import dedup_substrings
from reviewlake.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    sort_distinct_documents,
    prose,
    collect_dicts,
)
from tests.support import settings as sql_settings
from tests.support import shuffled_bytes


def assert_agrees_with_brute_force(spark, rows, width: int) -> None:
    assert_deduped(
        dedup_substrings(create_documents_df(spark, rows).repartition(3), width),
        rows,
        width,
    )


def assert_deduped(result, rows, width: int) -> None:
    seen_windows, expected = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        content = text.encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen_windows:
                removed_mask[start : start + width] = True
            seen_windows.add(content[start : start + width])
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        expected[doc_id, text] = (
            spans,
            np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
        )
    actual_rows = collect_dicts(result)
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        result = row["removed_spans"], row["kept_bytes"]
        assert result == expected[row["doc_id"], row["text"] or ""]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), max_size=5)
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    assert build_suffix_arrays(
        np.frombuffer(b"".join(texts), np.uint8), offsets
    ).tolist() == [
        offset + start
        for text, offset in zip(texts, offsets)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]


def test_deduplicates_exact_copies_edited_copies_and_shared_passages(spark):
    passage, text = prose(1, 30), prose(2, 400)
    window = "".join(Random(1).choices("abcdefgh", k=100))
    rows = [
        (n, f"{prose(100 + n, n % 9)}{passage}{prose(300 + n, n % 7)}")
        for n in range(120)
    ]
    rows += [
        (200, text),
        (201, text),
        (202, text.replace("mi ", "mé ")),
        (203, text[50:] + text),
    ]
    rows += [
        (210, window),
        (211, f"x{window}y"),
        (212, window[1:] + "z"),
        (213, window[:60]),
    ]
    assert_agrees_with_brute_force(
        spark, [*rows, (214, window[60:]), *EDGE_CASE_DOCUMENTS], 100
    )


def test_deduplicates_random_texts_in_small_arrow_batches(spark):
    rng = Random(2)
    rows = [(n, "".join(rng.choices("aaé", k=rng.randint(0, 90)))) for n in range(40)]
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_agrees_with_brute_force(spark, rows, 13)


def test_peak_shuffle_size_is_below_corpus_size_with_duplicates_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "MIN_PASS_BYTES", 1, raising=False)
    texts = [
        f"{prose(n, 300)} {prose(0, 20)} {prose(500 + n, 300)}" for n in range(1, 81)
    ]
    rows = [*enumerate(texts * 2), (3, texts[3]), (None, texts[5])]
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as shuffle_sizes:
            deduped_df = dedup_substrings(create_documents_df(spark, rows), 100)
    assert_deduped(deduped_df, rows, 100)
    assert 0 < max(shuffle_sizes) < sum(len(text.encode()) for _, text in rows)
