"""Tests for distributed operators against brute-force results and under data skew."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings, strategies

from tests.helpers import assert_same_rows, make_df, to_tuples
from tillbook import schemas
from tillbook.operators.asof import as_of_join
from tillbook.operators.components import connected_components
from tillbook.operators.joins import (
    attach_scalar_columns,
    two_sided_salted_join,
    lookup,
    null_safe_join,
)
from tillbook.operators.lanes import count_duplicates, add_row_numbers
from tillbook.operators.metrics import compare_metrics
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.sampling import apportion, stratified_sample


def max_partition_size(df) -> int:
    with_partition_id = df.selectExpr("spark_partition_id()", "*")
    return max(Counter(row[0] for row in to_tuples(with_partition_id)).values())


def scattered_positions(rng: random.Random) -> list[int]:
    """Return shuffled positions: runs across block and span boundaries, isolated values, int64 limits."""
    runs = {
        start + offset
        for start in (-20, 2**16 - 20, 2**40 - 20)
        for offset in range(400)
    }
    isolated = {rng.randrange(-(2**63), 2**63) for _ in range(800)}
    positions = sorted(runs | isolated | {-(2**63), 2**63 - 1})
    rng.shuffle(positions)
    return positions


def test_row_numbers_are_consecutive_regardless_of_partitioning(spark):
    positions = scattered_positions(random.Random(1))
    df = make_df(
        spark, [{"pos": pos} for pos in positions], {"pos": "bigint"}
    ).repartition(7)
    expected_rows = [
        (pos, row_number) for row_number, pos in enumerate(sorted(positions), start=1)
    ]
    assert_same_rows(
        add_row_numbers(df, "pos", "id").select("pos", "id"), expected_rows
    )


def test_duplicates_are_counted_within_and_across_buckets(spark):
    rng = random.Random(2)
    values = [None, "", *map(str, range(40))]
    rows = [
        (
            {"pos": pos, "a": "hot", "b": None}
            if rng.random() < 1 / 3
            else {"pos": pos, "a": rng.choice(values), "b": rng.choice(values)}
        )
        for pos in scattered_positions(rng)
    ]
    group_sizes = Counter((row["a"], row["b"]) for row in rows)
    df = make_df(spark, rows, {"pos": "bigint", "a": "string", "b": "string"})
    counted = count_duplicates(df, ["a", "b"], "pos").select(
        "pos", "copies", "has_copy"
    )
    expected_counts = [(row["pos"], group_sizes[row["a"], row["b"]]) for row in rows]
    assert_same_rows(counted, [(pos, size, size > 1) for pos, size in expected_counts])


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        key: [Decimal(rng.randint(-bound, bound)).scaleb(-4) for _ in range(size)]
        for key, size, bound in [
            ("a", 1, 9),
            ("b", 2, 9),
            ("c", 1001, 30),
            (None, 500, 10**13),
        ]
    }
    rows = [
        {"key": key, "x": x} for key, values in groups.items() for x in [*values, None]
    ]
    quantiles = {"low": Fraction(1, 5), "median": Fraction(1, 2), "top": Fraction(1)}
    df = make_df(spark, rows, {"key": "string", "x": schemas.PRICE_TYPE})
    expected_rows = [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "x", quantiles), expected_rows)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event(spark, forward):
    rng = random.Random(4)
    timestamps = [
        None,
        *(datetime(2024, 3, 1) + timedelta(hours=7 * step) for step in range(60)),
    ]

    def make_random_rows(count: int) -> list[dict]:
        keys = [None, "hot", "hot", "hot", *"abcdefgh"]
        return [
            {"id": n, "key": rng.choice(keys), "at": rng.choice(timestamps)}
            for n in range(count)
        ]

    def find_nearest_event_id(row: dict) -> int | None:
        candidates = [
            (event["at"], event["id"])
            for event in events
            if None not in (row["key"], row["at"], event["at"])
            and event["key"] == row["key"]
            and (event["at"] >= row["at"] if forward else event["at"] <= row["at"])
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    rows = make_random_rows(500)
    events = make_random_rows(200)
    schema = {"id": "int", "key": "string", "at": "timestamp_ntz"}
    joined = as_of_join(
        make_df(spark, rows, schema),
        make_df(spark, events, schema),
        ["key"],
        "at",
        "event",
        forward,
    )
    result = joined.selectExpr("id", "event.id AS event_id")
    assert_same_rows(result, [(row["id"], find_nearest_event_id(row)) for row in rows])


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    nodes = list(range(700))
    random.Random(5).shuffle(nodes)
    chain = nodes[:300]
    cycle = nodes[300:350]
    star = sorted(nodes[350:])
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1]), (900, 900)]
    edges += [(star[-1], leaf) for leaf in star] * 2
    edges_df = make_df(
        spark, [{"x": x, "y": y} for x, y in edges], {"x": "int", "y": "int"}
    )
    expected_rows = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(connected_components(edges_df), expected_rows)


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.integers(0, 10**12), max_size=5),
    strategies.integers(0, 2000),
)
def test_quotas_are_proportional_shares_rounded_up_or_down(sizes, sample_size):
    quotas = apportion({str(i): size for i, size in enumerate(sizes)}, sample_size)
    expected_total = min(sample_size, sum(sizes))
    assert sum(quotas.values()) == expected_total
    for size, quota in zip(sizes, quotas.values()):
        assert abs(quota - Fraction(size * expected_total, sum(sizes) or 1)) < 1


def test_stratified_sample_is_proportional_uniform_and_deterministic(spark):
    population = spark.range(200_000).selectExpr(
        "id", "if(id % 40 = 0, 'rare', 'usual') AS kind"
    )

    def draw_sample(df):
        return to_tuples(
            stratified_sample(df, "kind", ("usual", "rare", "absent"), "id", 1000)
        )

    sample = draw_sample(population)
    assert Counter(kind for _, kind in set(sample)) == {"usual": 975, "rare": 25}
    assert all(
        60 < count < 140 for count in Counter(n // 20_000 for n, _ in sample).values()
    )
    assert_same_rows(draw_sample(population.repartition(5)), sample)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_handles_skew_without_broadcast_or_aqe(unaided, how):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS key"
    df = unaided.range(0, 60_000, numPartitions=32).selectExpr("id", key_expr)
    lookup_df = df.groupBy("key").count().filter("key IS NULL OR key % 2 = 0")
    joined = lookup(df, lookup_df, ["key"], how)
    assert_same_rows(joined, null_safe_join(df, lookup_df, ["key"], how))
    assert max_partition_size(joined) < 7_000


def test_lookup_plan_size_does_not_grow_with_hot_key_count(unaided):
    session = unaided.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 20_000)

    def get_plan_size(num_keys: int) -> int:
        df = session.range(2_000_000).selectExpr(f"id % {num_keys} AS key")
        joined = lookup(df, session.range(num_keys).toDF("key"), ["key"])
        return len(joined._jdf.queryExecution().optimizedPlan().toString())

    assert get_plan_size(5000) < 1.2 * get_plan_size(10)


def test_skewed_duplicate_group_is_distributed_across_partitions(unaided):
    df = unaided.range(60_000).selectExpr(
        "id * 300 AS pos", "if(id % 3 = 0, 0, id) AS line"
    )
    counted = count_duplicates(add_row_numbers(df, "pos", "id"), ["line"], "pos")
    for column in ("has_copy", "copies"):
        assert max_partition_size(counted.select("id", column)) < 7_000


def test_attach_scalar_columns_handles_single_row_and_empty_input(spark):
    df = spark.range(2)
    scalar_df = spark.sql("SELECT 'x' AS a, int(NULL) AS b")
    assert to_tuples(attach_scalar_columns(df, scalar_df, "inner")) == [
        (0, "x", None),
        (1, "x", None),
    ]
    assert to_tuples(attach_scalar_columns(df, scalar_df.limit(0))) == [
        (0, None, None),
        (1, None, None),
    ]
    assert to_tuples(attach_scalar_columns(df, scalar_df.limit(0), "inner")) == []


def test_metrics_pass_within_one_cent_or_when_both_are_null(spark):
    reported = spark.sql(
        "VALUES ('near', 1.01), ('far', 1.02), ('nulls', NULL), ('half', NULL), ('extra', 1) "
        "AS figures(metric, value)"
    )
    computed = spark.sql(
        "VALUES ('near', 1), ('far', 1), ('nulls', NULL), ('half', 1), ('unlisted', NULL) "
        "AS figures(metric, value)"
    )

    def get_statuses(**kwargs):
        return dict(
            to_tuples(
                compare_metrics(reported, computed, **kwargs).select("metric", "status")
            )
        )

    common_statuses = {"near": "PASS", "far": "FAIL", "nulls": "PASS", "half": "FAIL"}
    assert get_statuses() == common_statuses | {"unlisted": "FAIL"}
    assert get_statuses(absent_is_null=True) == common_statuses | {
        "unlisted": "PASS",
        "extra": "FAIL",
    }


def test_two_sided_salted_join_handles_skew_on_either_or_both_sides(unaided):
    def make_skewed_df(id_col: str, hot_key: int, rare_key: int):
        key_expr = f"if(id < 20000, {hot_key}, if(id = 20000, {rare_key}, if(id > 20050, id, NULL)))"
        return unaided.range(21_000).selectExpr(f"id AS {id_col}", f"{key_expr} AS key")

    left = make_skewed_df("l", 1, 2)
    right = make_skewed_df("r", 2, 1)
    joined = two_sided_salted_join(left, right, ["key"], "xxhash64(l)", "xxhash64(r)")
    assert joined.columns == ["l", "key", "r"]
    rows = joined.selectExpr("l", "r", "spark_partition_id() AS task").collect()
    expected_rows = (
        left.join(right, left["key"].eqNullSafe(right["key"]))
        .select("l", "r")
        .collect()
    )
    assert sorted(row[:2] for row in rows) == sorted(map(tuple, expected_rows))
    hot_rows_per_task = Counter(row.task for row in rows if min(row.l, row.r) < 20_000)
    assert max(hot_rows_per_task.values()) < 8000
