"""Test table operators against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from carestrata.operators.column_tests import (
    accepted_values,
    count_failures,
    not_null,
    unique,
)
from carestrata.operators.columns import sanitize_columns, union_by_name
from carestrata.operators.dedup import latest_per_key
from carestrata.operators.graphs import find_roots, connected_components
from carestrata.operators.joins import skew_safe_join
from carestrata.operators.json_census import profile_json_fields
from carestrata.operators.medians import exact_medians
from carestrata.operators.schema_check import SchemaMismatchError, check_schema
from carestrata.operators.similarity import find_similar_text_pairs
from carestrata.operators.timelines import aggregate_as_of, find_change_points
from tests.support import at, frame, settings, to_sorted_tuples


def edit_distance(left: str, right: str) -> int:
    costs = range(len(right) + 1)
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for col, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[col + 1] + 1,
                    prev_costs[col] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("partitions", [1, 5])
def test_latest_per_key_keeps_entire_row_and_breaks_ties(spark, partitions):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 1, "x"),
        ("b", 1, "y"),
        (None, None, "undated"),
        (None, 0, "z"),
    ]
    df = frame(spark, rows, "key string, time int, value string", partitions)
    latest_df = latest_per_key(df, ["key"], ["time"], break_ties=True)
    assert to_sorted_tuples(latest_df) == [
        ("a", 2, None),
        ("b", 1, "y"),
        (None, 0, "z"),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_safe_join_matches_standard_join(spark, how, nulls_match):
    left = frame(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, ours string"
    )
    right = frame(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "w")], "key bigint, theirs string"
    )
    condition = (
        left["key"].eqNullSafe(right["key"])
        if nulls_match
        else left["key"] == right["key"]
    )
    expected_df = left.join(right, condition, how).drop(right["key"])
    assert to_sorted_tuples(
        skew_safe_join(left, right, ["key"], how, nulls_match)
    ) == to_sorted_tuples(expected_df)


def test_sanitize_columns_normalizes_names_and_rejects_collisions(spark):
    assert sanitize_columns(spark.range(1).toDF("Claim (No)")).columns == ["claim_no"]
    with pytest.raises(ValueError, match="a_b"):
        sanitize_columns(spark.range(1).select("id", "id").toDF("A B", "a-b"))


def test_union_by_name_fills_missing_columns_with_null(spark):
    union_df = union_by_name(
        [
            frame(spark, [(1, "x")], "a int, b string"),
            frame(spark, [("y",)], "b string"),
        ]
    )
    assert to_sorted_tuples(union_df) == [(1, "x"), (None, "y")]


def test_check_schema_logs_mismatches_and_raises_only_in_strict_mode(spark, caplog):
    df = spark.range(1).withColumn("extra", lit(1))
    assert check_schema(df, {"id": "bigint"}, "visits") == []
    assert len(check_schema(df, {"id": "string", "cost": "double"}, "visits")) == 2
    assert (
        "Type mismatch: id is bigint, not string; Missing column: cost" in caplog.text
    )
    with pytest.raises(SchemaMismatchError):
        check_schema(df, {"cost": "double"}, "visits", strict=True)


def test_column_tests_count_null_rows_and_failing_values(spark):
    tests = [not_null("code"), unique("code"), accepted_values("code", ["a"])]
    df = frame(
        spark,
        [(code,) for code in ["a", "a", "a", "A", "", None, None, None]],
        "code string",
    )
    failures = dict(
        to_sorted_tuples(count_failures(df, tests), "test_name", "failures")
    )
    assert failures == {"not_null": 3, "unique": 1, "accepted_values": 2}
    assert (
        to_sorted_tuples(count_failures(df.limit(0), tests), "passed") == [(True,)] * 3
    )


def test_profile_json_fields_counts_values_and_distinct_documents(spark):
    bodies = [
        '{"a": 1, "a": 2.5, "b.c": [[]], "b": {"c": [null]}}',
        '{"a": "1", "b": null}',
        '{"a": NaN}',
        "[1]",
        None,
    ]
    assert to_sorted_tuples(
        profile_json_fields(
            frame(spark, [(body,) for body in bodies], "body string", 1), "body"
        )
    ) == [
        ("$.a", "number", 2, 1, True),
        ("$.a", "string", 1, 1, True),
        ("$.b", "null", 1, 1, False),
        ("$.b", "object", 1, 1, False),
        ("$.b.c", "array", 2, 1, False),
        ("$.b.c[]", "array", 1, 1, False),
        ("$.b.c[]", "null", 1, 1, False),
    ]


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    ids = rng.sample(range(10_000), 400)
    edges = list(itertools.pairwise(ids[:100])) + [
        (ids[100], neighbor) for neighbor in ids[100:250]
    ]
    edges += [tuple(rng.choices(ids[250:], k=2)) for _ in range(80)]
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    nodes_df = frame(spark, [(node,) for node in ids], "node int")
    result_df = connected_components(
        nodes_df, frame(spark, [*edges, *edges[:9], (ids[-1], None)], "a int, b int")
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_find_roots_handles_deep_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {node: node + 1 for node in range(70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
    }
    parents |= {node: rng.randrange(95, 190) for node in range(104, 180)}

    def get_root_and_depth(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    result_df = find_roots(
        frame(spark, [*parents.items(), (999, None)], "node int, parent int")
    )
    assert to_sorted_tuples(result_df) == [
        (node, *get_root_and_depth(node)) for node in sorted(parents)
    ]


def test_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "spread": [rng.lognormvariate(5, 2) for _ in range(501)],
        "close": [100 + rng.random() / 1000 for _ in range(200)],
        "repeated": [7.0] * 300 + [1.0, 9e99],
        "far apart": [1e-300, 1e300],
        "signed": [-5.0, -2.0, 0.0, 3.0],
        None: [2.5],
    }
    df = frame(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    actual = {
        key: (count, median)
        for key, count, median in to_sorted_tuples(exact_medians(df, ["key"], "x"))
    }
    assert actual == {
        key: (len(values), statistics.median(values)) for key, values in groups.items()
    }


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_find_similar_text_pairs_returns_all_matches_in_large_blocks(
    spark, max_distance
):
    rng = random.Random(max_distance)
    texts = {(1, "".join(rng.choices("ab𝒜", k=rng.randrange(8)))) for _ in range(90)}
    texts |= {
        (2, "ana " + "".join(rng.choices("klmno", k=rng.randrange(3, 6))))
        for _ in range(260)
    }
    expected = [
        (left_block, left_text, right_text, distance)
        for (left_block, left_text), (
            right_block,
            right_text,
        ) in itertools.combinations(sorted(texts), 2)
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= max_distance
    ]
    df = frame(spark, [*texts, *texts, (None, "ab"), (1, None)], "day int, name string")
    assert (
        to_sorted_tuples(find_similar_text_pairs(df, "day", "name", max_distance))
        == expected
    )


@pytest.fixture(params=["1", "6", "40"])
def any_number_of_slots(request, spark):
    shuffle_conf = {"spark.sql.shuffle.partitions": request.param}
    with settings(
        spark,
        {**shuffle_conf, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.mark.usefixtures("any_number_of_slots")
def test_change_points_are_independent_of_partition_boundaries(spark):
    rng = random.Random(5)
    events = [
        (
            rng.choice("aaab"),
            at(1, rng.randrange(60) / 2),
            i,
            rng.choice(["x", "x", "x", "y", None]),
        )
        for i in range(150)
    ]
    changes_by_key = defaultdict(list)
    for key, ts, _, value in sorted(events):
        if not changes_by_key[key] or changes_by_key[key][-1][0] != value:
            changes_by_key[key].append((value, ts))
    expected = [
        (
            key,
            i,
            value,
            previous and {"value": previous[0]},
            ts,
            following and following[1],
        )
        for key, changes in changes_by_key.items()
        for i, (previous, (value, ts), following) in enumerate(
            zip([None, *changes], changes, [*changes[1:], None]), 1
        )
    ]
    df = frame(spark, events, "key string, time timestamp, number int, value string")
    result_df = find_change_points(df, "key", ["time", "number"], ["value"])
    assert to_sorted_tuples(result_df) == expected


@pytest.mark.usefixtures("any_number_of_slots")
@pytest.mark.parametrize("look_ahead", [False, True])
def test_aggregate_as_of_matches_brute_force(spark, look_ahead):
    rng = random.Random(6)
    events = [(rng.choice("aab"), at(1, rng.randrange(200)), i, i) for i in range(80)]
    rows = [
        (i, rng.choice(["a", "b", "c", None]), at(1, rng.randrange(200)))
        for i in range(60)
    ]
    rows.append((60, "a", None))

    def get_amounts(key, as_of):
        key_events = [
            (ts, amount)
            for event_key, ts, amount, _ in events
            if event_key == key and as_of
        ]
        return [
            amount
            for ts, amount in key_events
            if (ts >= as_of if look_ahead else ts <= as_of)
        ]

    result_df = aggregate_as_of(
        frame(spark, rows, "number int, key string, moment timestamp"),
        frame(spark, events, "key string, at timestamp, total int, least int"),
        "key",
        F.col("moment"),
        {"total": "sum", "least": "min"},
        look_ahead,
    )
    assert to_sorted_tuples(result_df) == [
        (*row, sum(get_amounts(*row[1:])), min(get_amounts(*row[1:]), default=None))
        for row in rows
    ]


def test_profile_json_fields_handles_deep_nesting_and_skips_malformed_json(spark):
    nested = '{"a": ' + "[" * 12_000 + '"]", {"b": 1}' + "]" * 12_000 + "}"
    df = frame(
        spark,
        [(nested,), (nested[:-1],), (nested + "]",), (nested.replace(", {", " {"),)],
        "body string",
        1,
    )
    counts_df = profile_json_fields(df, "body").groupBy("json_type").sum("value_count")
    assert to_sorted_tuples(counts_df) == [
        ("array", 12_000),
        ("number", 1),
        ("object", 1),
        ("string", 1),
    ]
