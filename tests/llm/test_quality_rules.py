"""Test quality metrics against a reference implementation and line rules against known examples."""

import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from reviewlake.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_violated_rule,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    prose,
    collect_dicts,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINE_CASES = {
    "A plain sentence, which costs $5 & ends well.": None,
    "It ends. “And then it is cut": None,
    "这是一句话。好": None,
    " \t": None,
    "Home | Shop | About. | Contact": "navigation",
    "Home > Kitchen > Mugs": "navigation",
    "Read more...": "navigation",
    "© 2024 Mug Makers. All Rights Reserved.": "boilerplate",
    f"Our privacy policy is long. {prose(1, 40)}": None,
    "a heading without an end": "punctuation",
    "BUY!! NOW!! OK!!": "punctuation",
    "so### many$$$ signs.": "punctuation",
}


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = Random(1)
    parts = ["a", "b", "ab", "é😀", "#", "<|>", " ", " ", " ", "\n", "\t", " "]
    rows = [
        (n, "".join(rng.choices(parts, k=4 * n))) for n in range(120)
    ] + EDGE_CASE_DOCUMENTS
    actual = collect_dicts(apply_quality_rules(create_documents_df(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row["text"] or ""
        )
        assert not (row["base_failed"] and row["kept"])


def test_reports_first_violated_rule_per_line(spark):
    lines_df = create_documents_df(spark, enumerate(LINE_CASES))
    assert (
        dict(
            lines_df.select(
                "text", first_violated_rule(F.col("text"), QualityRules())
            ).collect()
        )
        == LINE_CASES
    )


def test_rejects_document_when_too_much_text_is_removed(spark):
    body = prose(1, 50)
    menu = "Home | Shop | Help"
    keywords = prose(2, 40).replace(".", "")
    texts = [f"{menu}\n{body}\n\nAll rights reserved.", f"{body}\n{keywords}"]
    actual = collect_dicts(
        apply_quality_rules(
            create_documents_df(spark, enumerate([*texts, body, prose(1, 49)]))
        )
    )
    assert [(row["base_failed"], row["kept"]) for row in actual] == [
        (False, True),
        (False, False),
        (False, True),
        (True, False),
    ]
    assert [row["clean_text"] for row in actual[:3]] == [f"{body}\n", body, body]
    assert (actual[0]["n_navigation_lines"], actual[0]["n_boilerplate_lines"]) == (1, 1)
