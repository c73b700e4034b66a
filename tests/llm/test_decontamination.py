"""Test benchmark contamination detection. All questions are synthetic."""

import pytest

from reviewlake.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    prose,
    collect_dicts,
)
from tests.rows import create_df

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market, where the baker gives {3} a loaf. On the way back {4} stops "
    "after {5} {6} and waits for {7} to catch up. How far is {8} from home at that moment?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Mira", 12, "km", "Mira", "Mira", 4.5, "km", "Tom", "Mira"
)
RENAMED_ITEM = QUESTION_TEMPLATE.format(
    "Noor", "thirty", "miles", "Noor", "Noor", 7, "miles", "Éla", "Noor"
)
SCRAMBLED_ITEM = QUESTION_TEMPLATE.format(
    "Noor", 3, "miles", "Ada", "Ben", 3, "hours", "Noor", "Kit"
)
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (7, BENCHMARK_ITEM),
    (2, prose(2, 60)),
    (3, "which river crosses both capitals"),
    (4, "the market"),
    (5, None),
    (6, ""),
    (None, prose(3, 20)),
]
CASES = {
    f"{prose(10, 30)} {BENCHMARK_ITEM} {prose(11, 30)}": [(1, False)],
    BENCHMARK_ITEM.upper().replace(" ", " |\n"): [(1, False)],
    f"{prose(12, 30)} {RENAMED_ITEM}": [(1, True)],
    SCRAMBLED_ITEM: [],
    " ".join(prose(2, 60).split()[10:25]): [(2, False)],
    " ".join(prose(2, 60).split()[10:20]): [],
    " x ".join(" ".join(prose(2, 60).split()[i : i + 9]) for i in (0, 9)): [(2, False)],
    f"So: which river crosses both capitals? {prose(3, 20)}": [
        (None, False),
        (3, False),
    ],
    "Sam walks 12 km to the market.": [],
}


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_TOKENS, 0])
def test_copies_and_consistent_variants_are_flagged(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TOKENS", broadcast_limit)
    rows = [*enumerate(CASES), *enumerate(CASES), *EDGE_CASE_DOCUMENTS]
    benchmark_df = create_df(spark, "item_id long, text string", BENCHMARK)
    actual = collect_dicts(
        decontamination.flag_contamination(
            create_documents_df(spark, rows), benchmark_df
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected = CASES.get(row["text"], [])
        assert [
            (leak["item_id"], leak["reparameterised"]) for leak in row["leaks"]
        ] == expected
        assert row["contaminated"] == bool(expected)
    coverage = {
        row["doc_id"]: row["leaks"][0]["coverage"] for row in actual if row["leaks"]
    }
    assert (coverage[0], coverage[4]) == (1, 15 / 60)


def test_flags_reparameterised_items_with_many_names_numbers_and_units(spark):
    weights_template = "{} has {}, {} has {}, and {} has {}. What is the total?"
    series_template = "{} are sorted and then added to {}"
    items = [
        (1, weights_template.format("Tom", "3 kg", "Ann", "5 kg", "Bob", "7 kg")),
        (2, series_template.format(list(range(12)), list(range(20, 50)))),
    ]
    cases = {
        weights_template.format("Eva", "4 lb", "Raj", "9 lb", "Kim", "2 lb"): [
            (1, 1, True)
        ],
        series_template.format(list(range(50, 62)), list(range(70, 100))): [
            (2, 1, True)
        ],
        weights_template.format("Bob", "5 lb", "Ann", "5 kg", "Bob", "7 kg"): [
            (1, 13 / 17, False)
        ],
        weights_template.format("Eva", "4 lb", "Eva", "4 oz", "Eva", "4 g"): [],
        "Eva ran 4 km, Raj ran 9 km, and Kim ran 2 km. What is the total?": [],
        str(list(range(100, 400))): [],
    }
    rows = [
        (n, f"{prose(n, 20)} 1 {text} 2 {prose(n + 9, 20)}")
        for n, text in enumerate(cases)
    ]
    benchmark_df = create_df(spark, "item_id long, text string", items)
    result = decontamination.flag_contamination(
        create_documents_df(spark, rows), benchmark_df
    ).orderBy("doc_id")
    assert [list(map(tuple, row.leaks)) for row in result.collect()] == list(
        cases.values()
    )
