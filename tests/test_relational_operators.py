"""Test cleaning, joins, merges, constraints and ranking on both the small- and large-table code paths."""

from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count_if, spark_partition_id, xxhash64

from tallymill.operators import cleaning, joins, merging, ranking
from tallymill.operators.constraints import (
    ConstraintViolation,
    TableConstraints,
    raise_on_violations,
    build_violation_report,
)
from tallymill.operators.frequent_keys import find_frequent_keys, key_hash
from tallymill.runtime.sizes import ROWS_PER_TASK_SETTING, create_small_df
from tests.support import NAN, assert_same_rows


@pytest.fixture(params=["small", "large"])
def either_route(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def make_skewed_df(spark, n, value_column):
    """Create a DataFrame in which at least a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 17 > 0 THEN id % 11 END AS key"
    return spark.range(n).selectExpr(key_expr, f"id AS {value_column}")


def group_by_key(df):
    groups = {}
    for key, value in df.collect():
        groups.setdefault(key, []).append(value)
    return groups.items()


def test_null_tokens_are_found_and_replaced(spark):
    df = create_small_df(
        spark, [(1, "?", "a?"), (2, "4", "?")], "id int, a string, b string"
    )
    assert_same_rows(
        cleaning.find_token_positions(df, "id", ["?"]), [(1, "a"), (2, "b")]
    )
    assert_same_rows(
        cleaning.replace_null_tokens(df, ["?"]), [(1, None, "a?"), (2, "4", None)]
    )


def test_cast_truncates_decimals_and_raises_or_returns_null_on_invalid_input(spark):
    df = create_small_df(spark, zip(["18.9", "many", None]), "n string")
    assert_same_rows(
        cleaning.cast_columns(df, "n int", strict=False), zip([18, None, None])
    )
    with pytest.raises(PySparkException, match="n is not a valid int: many"):
        cleaning.cast_columns(df, "n int").collect()


def test_completeness_check_accepts_or_rejects_every_row(spark):
    df = create_small_df(spark, [(1, ""), (NAN, ""), (1, None)], "x double, y string")
    accepted_df, rejected_df = cleaning.reject_incomplete_rows(df)
    assert_same_rows(accepted_df, [(1.0, "")])
    assert_same_rows(rejected_df.select("reason"), zip(["missing x", "missing y"]))


@pytest.mark.parametrize(
    ("how", "many_to_many"),
    [
        ("inner", True),
        ("inner", False),
        ("left", False),
        ("left_semi", False),
        ("left_anti", False),
    ],
)
def test_skew_join_matches_regular_join(spark, as_if_large, how, many_to_many):
    left = make_skewed_df(spark, 300, "a")
    right = make_skewed_df(spark, 150, "b").filter("key IS DISTINCT FROM 5")
    joined_df = joins.skew_join(left, right, ["key"], how, many_to_many=many_to_many)
    assert_same_rows(joined_df, left.join(right, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_large):
    joined_df = joins.skew_join(
        make_skewed_df(spark, 3000, "a"), spark.range(11).toDF("key"), ["key"]
    )
    hot_key_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in hot_key_counts_df.collect()) < 1000 / 3


def test_skew_join_splits_high_fanout_key_even_when_inputs_are_small(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 200)
    left, right = (
        spark.range(0, 199, 1, 1).selectExpr("id DIV 1000 AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_df = joins.skew_join(left, right, ["key"], many_to_many=True)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 199**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_sketch_finds_hot_key_and_sampling_finds_less_frequent_key(spark):
    df = spark.range(0, 1_500_000, 1, 2).selectExpr(
        "if(id % 3 = 0, -1, if(id % 7500 = 1, -2, id)) AS key"
    )
    hot_hash, less_frequent_hash = (
        row[0] for row in spark.range(-1, -3, -1).select(key_hash(["id"])).collect()
    )
    sketched = find_frequent_keys(df, ["key"])
    sampled = find_frequent_keys(df, ["key"], resolution=50)
    assert (
        list(sketched.listed) == [hot_hash]
        and abs(sketched.of(hot_hash) - 500_000) <= sketched.others >= 200
    )
    assert set(sampled.listed) == {hot_hash, less_frequent_hash} and sampled.of(
        less_frequent_hash
    ) == pytest.approx(200, rel=0.5)


def test_chained_lookups_scan_source_table_once(spark, as_if_large, results):
    df = results.write(
        "rows",
        make_skewed_df(spark, 300, "id").selectExpr(
            "id", *(f"key AS {name}" for name in "abcd")
        ),
    )
    lookup_df = spark.range(11).selectExpr("id", "-id")
    lookups = [
        joins.Lookup(lookup_df.toDF(name, f"minus_{name}"), name) for name in "abcd"
    ]
    joined_df = joins.join_lookups(df, lookups)
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    assert (
        joined_df.filter(
            " AND ".join(f"-{name} <=> minus_{name}" for name in "abcd")
        ).count()
        == 300
    )


def test_align_columns_preserves_all_keys(spark):
    left = create_small_df(spark, [(1, "a")], "id int, x string")
    right = create_small_df(spark, [(2, "b")], "id int, y string")
    assert_same_rows(
        joins.align_columns([left, right], "id"), [(1, "a", None), (2, None, "b")]
    )


def test_ordered_upsert_keeps_latest_row(spark):
    schema = "id int, value string, seen int"
    target_df = create_small_df(
        spark, [(1, "kept", 5), (2, "old", 5), (3, "newer", 5)], schema
    )
    updates_df = create_small_df(
        spark, [(2, None, 6), (3, "late", 4), (4, "new", 0)], schema
    )
    common_rows = [(1, "kept", 5), (2, None, 6), (4, "new", 0)]
    assert_same_rows(
        merging.upsert(target_df, updates_df, ["id"]), [*common_rows, (3, "late", 4)]
    )
    assert_same_rows(
        merging.upsert(target_df, updates_df, ["id"], ["seen"]),
        [*common_rows, (3, "newer", 5)],
    )
    assert_same_rows(
        merging.find_new_rows(target_df, updates_df.union(updates_df), ["id"]),
        [(4, "new", 0)],
    )


def test_constraint_violations_are_counted_per_rule_and_raise(spark):
    pets_df = create_small_df(
        spark,
        [("a", 1), ("a", 1), ("a", 2), ("😀😀", 3), ("abc", None)],
        "name string, owner int",
    )
    constraints = TableConstraints(
        ["name", "owner"],
        {"name": 2},
        key=["name", "owner"],
        parents={"owner": "owners"},
    )
    owners_df = create_small_df(spark, zip([2, 2, 9]), "owner int")
    report_df = build_violation_report(
        {"pets": pets_df}, {"pets": constraints}, {"owners": owners_df}
    )
    counts = [
        ("not_null", "name", 0),
        ("not_null", "owner", 1),
        ("too_long", "name", 1),
    ]
    counts += [("repeated_key", "name,owner", 1), ("no_parent", "owner", 3)]
    assert_same_rows(
        report_df, [("pets", rule, column, 5, count) for rule, column, count in counts]
    )
    with pytest.raises(ConstraintViolation, match="pets.owner: 3 x no_parent"):
        raise_on_violations(report_df)


def test_row_numbers_are_sequential_per_group_including_null_key(spark, either_route):
    df = make_skewed_df(spark, 200, "value")
    expected = [
        (key, value, rank)
        for key, values in group_by_key(df)
        for rank, value in enumerate(values, 1)
    ]
    assert_same_rows(
        ranking.with_row_number(df.repartition(5), ["value"], by=["key"]), expected
    )


def test_hash_order_selects_exact_counts_despite_collisions(spark):
    df = spark.range(500)
    conditions = ranking.HashOrder(df, xxhash64(col("id") % 40), "id").among_first(
        [0, 1, 13, 250, 499, 500]
    )
    assert list(df.agg(*map(count_if, conditions.values())).first()) == list(conditions)


def test_running_sums_continue_across_range_boundaries(spark, either_route):
    df = make_skewed_df(spark, 200, "value")
    expected = [
        (key, *pair, sum(values))
        for key, values in group_by_key(df)
        for pair in zip(values, accumulate(values))
    ]
    sums_df = ranking.with_running_sums(
        df, ["value"], {"so_far": "value"}, ["key"], totals={"total": "value"}
    )
    assert_same_rows(sums_df.select("key", "value", "so_far", "total"), expected)


def test_running_maxima_forward_fill_nulls(spark, either_route):
    df = spark.range(1, 200).selectExpr("id", "if(id % 70 = 0, id, NULL) AS known")
    filled_df = ranking.with_running_maxima(df, ["id"], {"known": "known"})
    assert_same_rows(filled_df, [(n, n // 70 * 70 or None) for n in range(1, 200)])


@pytest.mark.parametrize("n", [2, 1001])
def test_top_n_per_group_returns_first_n_rows(spark, either_route, n):
    df = make_skewed_df(spark, 3300, "value")
    expected = [
        (key, value, rank)
        for key, values in group_by_key(df)
        for rank, value in enumerate(values[:n], 1)
    ]
    assert_same_rows(ranking.top_n_per_group(df, ["key"], ["value"], n), expected)
