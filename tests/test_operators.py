"""Test generic operators against brute-force results, including the code paths for skewed keys."""

from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from reviewlake.operators.cooccurrence import TILE_ITEMS, count_cooccurrences
from reviewlake.operators.graph import connected_components, resolve_chains
from reviewlake.operators.inference import profile_json
from reviewlake.operators.joins import salted_left_join
from reviewlake.operators.nesting import fingerprint, flatten, unnest
from reviewlake.operators.ranking import get_latest_per_key
from reviewlake.operators.sequences import (
    SKEW_THRESHOLD_ROWS,
    as_of_join,
    build_scd2_versions,
)
from tests.rows import create_df
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

KEYS = ["hot"] * 30 + [None] * 10 + [f"k{i}" for i in range(40)]
with_and_without_slicing = pytest.mark.parametrize(
    "small_key_rows", [SKEW_THRESHOLD_ROWS, 5], ids=["whole", "sliced"]
)


def test_get_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, 1, None), ("a", 1, 9, "old"), (None, 1, 1, "x"), ("", 1, 1, "y")]
    df = create_df(spark, "key string, load int, id int, value string", rows)
    assert_same_rows(
        get_latest_per_key(df, ["key"], ["load", "id"], F.count("*").alias("copies")),
        [("a", 2, 1, None, 2), (None, 1, 1, "x", 1), ("", 1, 1, "y", 1)],
    )


def test_salted_left_join_does_not_drop_or_duplicate_rows(spark):
    left = [("hot", 1), ("hot", 2), ("few", 3), ("unmatched", 4)]
    right = [*(("hot", i) for i in range(500)), ("few", 1), ("few", 2), ("unwanted", 1)]
    joined_df = salted_left_join(
        create_df(spark, "key string, a int", left),
        create_df(spark, "key string, b int", right),
        ["key"],
        share_rows=100,
    )
    matches = {
        key: [b for right_key, b in right if right_key == key] or [None]
        for key, _ in left
    }
    assert_same_rows(joined_df, [(key, a, b) for key, a in left for b in matches[key]])


def test_flatten_and_unnest(spark):
    schema = "_row_id string, a struct<`b.c`:struct<d:int>>, items array<struct<x:struct<y:int>>>"
    rows = [
        ("r", {"b.c": {"d": 1}}, [{"x": {"y": 2}}, None]),
        ("s", None, None),
        ("t", None, []),
    ]
    df = create_df(spark, schema, rows)
    assert flatten(df).columns == ["_row_id", "a__b.c__d"]
    assert_same_rows(flatten(df), [("r", 1), ("s", None), ("t", None)])
    assert unnest(df, "items").columns == ["_row_id", "_parent_id", "_list_idx", "x__y"]
    assert_same_rows(unnest(df, "items"), [("r/0", "r", 0, 2), ("r/1", "r", 1, None)])


def test_fingerprint_compares_leaf_values(spark):
    equivalent = [(None, None), ({"a": None, "b": None}, [])]
    distinct = [({"a": "", "b": None}, []), ({"a": None, "b": ""}, []), (None, [None])]
    distinct += [(None, [1, 2]), (None, [2, 1])]
    df = create_df(
        spark,
        "s struct<a: string, b: string>, micros array<long>",
        equivalent + distinct,
    )
    df = df.select("s", F.transform("micros", F.timestamp_micros).alias("times"))
    fingerprints = collect_tuples(df.select(fingerprint(F.struct("*"), df.schema)))
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 1 + len(distinct)


@with_and_without_slicing
def test_as_of_join(spark, small_key_rows):
    rng = Random(1)
    times = [*range(30), *[12] * 20, None]
    rows = [(rng.choice(KEYS), i, rng.choice(times)) for i in range(600)]
    events = [(rng.choice(KEYS), rng.choice(times), i) for i in range(40)]

    def get_latest_event(key, time):
        matches = [
            e[1:]
            for e in events
            if None not in (*e, time) and e[0] == key and e[1] <= time
        ]
        return max(matches, default=(None, None))

    joined_df = as_of_join(
        create_df(spark, "key string, id int, asked int", rows),
        create_df(spark, "key string, known int, event int", events + events[:5]),
        ["key"],
        "asked",
        "known",
        ["event"],
        small_key_rows,
    )
    assert ("_slice" in get_physical_plan(joined_df)) == (small_key_rows == 5)
    assert_same_rows(
        joined_df, [(key, id, ts, *get_latest_event(key, ts)) for key, id, ts in rows]
    )


@with_and_without_slicing
@pytest.mark.parametrize("change_chance", [0.01, 0.5], ids=["long runs", "short runs"])
def test_build_scd2_versions(spark, small_key_rows, change_chance):
    rng, state, rows = Random(2), None, []
    for row_id in range(800):
        state = rng.choice([1, 2, None]) if rng.random() < change_chance else state
        rows.append((rng.choice(KEYS), row_id, state, rng.randrange(1000)))
    expected = []
    for key in set(KEYS):
        key_rows = (row for row in rows if row[0] == key)
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        starts = [run[0][3] for run in runs] + [None]
        for i, run in enumerate(runs):
            expected.append((key, i + 1, run[0][2], len(run), starts[i], starts[i + 1]))
    rng.shuffle(rows)
    df = create_df(spark, "key string, id int, state int, time int", rows)
    history_df = build_scd2_versions(
        df, ["key"], ["id"], ["state"], "time", small_key_rows
    )
    assert ("_slice" in get_physical_plan(history_df)) == (small_key_rows == 5)
    assert_same_rows(history_df, expected)


def test_resolve_chains(spark):
    edges = {("long", node): node + 1 for node in range(130)}
    edges |= {("loops", node): (node + 1) % 7 for node in range(7)}
    edges |= {("loops", 20): 21, ("loops", 21): 3, ("loops", 30): 30, ("loops", 40): 50}
    edges |= {("star", node): 0 for node in range(1, 50)}

    def find_terminal_node(scope, node):
        for hops in range(len(edges) + 1):
            if (scope, node) not in edges:
                return node, hops
            node = edges[scope, node]
        return None, None

    rows = [(*key, target) for key, target in edges.items()]
    resolved_df = resolve_chains(
        create_df(spark, "scope string, node int, next int", rows), ["scope"]
    )
    assert_same_rows(
        resolved_df, [(*row, *find_terminal_node(*row[:2])) for row in rows]
    )


def test_connected_components(spark):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, node) for node in range(1001, 1200)] + [(5000, 5000), (1001, 1000)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(create_df(spark, "a int, b int", edges))
    ):
        actual[component].append(node)
    expected = [sorted(nodes) for nodes in set(components.values()) if len(nodes) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(expected)
    assert all(component in nodes for component, nodes in actual.items())


@pytest.mark.parametrize("tile_items", [TILE_ITEMS, 3])
def test_count_cooccurrences(spark, tile_items):
    rng = Random(4)
    basket_sizes = [rng.choice([1, 2, 2, 3, 5, 5, 30]) for _ in range(80)] + [400]
    entries = [
        (basket, rng.randrange(90), rng.random() < 0.4)
        for basket, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    pair_counts = Counter()
    marked_pair_counts = Counter()
    basket_counts = Counter()
    for _, rows in groupby(entries, key=lambda entry: entry[0]):
        rows = list(rows)
        items = sorted({item for _, item, _ in rows})
        basket_counts.update(items)
        pair_counts.update(combinations(items, 2))
        marked_pair_counts.update(
            combinations(sorted({item for _, item, marked in rows if marked}), 2)
        )
    assert_same_rows(
        count_cooccurrences(
            create_df(spark, "basket int, item int, marked boolean", entries),
            tile_items,
        ),
        [
            (a, b, count, marked_pair_counts[a, b], basket_counts[a], basket_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_count_cooccurrences_avoids_pair_explosion_for_large_basket(spark):
    large_df = spark.range(200_000).selectExpr(
        "-1L AS basket", "id AS item", "false AS marked"
    )
    small_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS basket", "id AS item", "false AS marked"
    )
    assert count_cooccurrences(large_df.union(small_df)).count() == 100_000


def test_profile_json_handles_arbitrary_nesting_depth(spark):
    depth = 100
    documents = [
        '{"k": ' * depth + "1" + "}" * depth,
        '{"a": [[1, 2.5], [], null], "b": {"c.d": "2024-01-01T00:00:00Z"}, "e": true}',
        '{"a": "x"}',
    ]
    df = create_df(spark, "text string", [(text,) for text in documents])
    assert_same_rows(
        profile_json(df.select(F.parse_json("text").alias("json")), "json"),
        [
            (["k"] * depth, "bigint", 1),
            (["a", None, None], "bigint", 1),
            (["a", None, None], "double", 1),
            (["a", None], None, 2),
            (["a"], "string", 1),
            (["b", "c.d"], "timestamp", 1),
            (["e"], "boolean", 1),
        ],
    )
