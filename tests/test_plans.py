"""Test the physical plan properties that the queries need in order to scale."""

import re

import pytest

from tallymill.plans.fuel import queries as fuel
from tallymill.plans.grains import queries as grains
from tallymill.plans.music import queries as music
from tallymill.plans.sleep import queries as sleep


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        music.artist_name_matches,
        fuel.describe_numeric,
        fuel.ordered_residuals,
        fuel.balanced_folds,
        fuel.bootstrap_sample,
        sleep.category_frequency,
        sleep.encoded_correlation_matrix,
        grains.group_by_prediction,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_python_udf(
    plan_of, as_if_large, query
):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython",
        plan_of(query),
    )


@pytest.mark.parametrize(
    "query", [fuel.design_matrix, sleep.minmax_scale, sleep.three_way_split]
)
def test_row_wise_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


def test_histogram_repartitions_empty_bin_ranges_before_expanding(plan_of):
    assert "RoundRobinPartitioning" in plan_of(fuel.fd_histogram)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(music.artist_name_matches)
    assert (
        "GreaterThan(scrobbles,10000)" in plan
        and "struct<row_id:bigint,artist_name:string,track_id:string>" in plan
    )


def test_each_python_udf_runs_once_per_image(plan_of):
    plan = plan_of(grains.explanation_masks)
    assert [
        plan.count(f"{udf_name}(pixels")
        for udf_name in ("apply_model", "segment", "explain")
    ] == [1, 1, 1]
