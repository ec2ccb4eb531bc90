"""Test column expressions against known values."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import DoubleType, LongType

from tallymill.functions import arrays, numbers, text
from tallymill.functions.aggregates import pearson, population_std
from tallymill.functions.distributions import normal_survival, standard_normal_cdf
from tallymill.functions.quantile_rules import (
    linear_rank,
    plotting_rank,
    quantile_of_sorted,
)
from tallymill.runtime.sizes import create_small_df
from tests.support import INF, NAN


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression for each input value of column ``x``."""
    return lambda expression, inputs, data_type: [
        row[0]
        for row in create_small_df(spark, zip(inputs), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_name_id_hashes_lowercase_code_points(evaluate):
    ids = {
        "Rock": 3506021,
        "ROCK": 3506021,
        "Beyoncé": 4082720923,
        "a😀": 131519,
        "": 0,
        None: 48,
    }
    ids |= {
        "a@": 3071,
        "b!": 3071,
        "İ": 31 * ord("i") + 0x307,
        "ΑΣ": 31 * ord("α") + ord("ς"),
        "\n": 10,
    }
    assert evaluate(text.name_id("x"), ids, "string") == list(ids.values())


def test_leading_year_requires_four_ascii_digits(evaluate):
    years = {
        "2014": 2014,
        "2014-06-30": 2014,
        "0000": 0,
        "97": None,
        "+201": None,
        "٢٠١٤": None,
        None: None,
    }
    assert evaluate(text.leading_year("x"), years, "string") == list(years.values())


def test_lookups_return_null_for_unknown_values(evaluate):
    inputs = ["b", "B", "", None]
    assert evaluate(text.map_values("x", {"b": 1, "": 0}), inputs, "string") == [
        1,
        None,
        0,
        None,
    ]
    assert evaluate(text.index_of("x", ["", "b"]), inputs, "string") == [
        1,
        None,
        0,
        None,
    ]
    assert evaluate(text.index_of("x", []), inputs, "string") == [None] * 4
    assert evaluate(text.null_if_token("x", ["b", ""]), inputs, "string") == [
        None,
        "B",
        None,
        None,
    ]


def test_only_plain_decimals_are_parsed(evaluate):
    invalid_inputs = ["1e3", " 1", "1,000", "NaN", ".", "", "1.2.3", "1\n", "9" * 400]
    long_cases = {
        "41.9": 41,
        "-.5": 0,
        "+3120.": 3120,
        "9007199254740993": 2**53 + 1,
    } | dict.fromkeys(invalid_inputs)
    assert evaluate(
        numbers.parse_plain_decimal("x", LongType()), long_cases, "string"
    ) == list(long_cases.values())
    double_cases = {"41.9": 41.9, "-.5": -0.5} | dict.fromkeys(invalid_inputs)
    assert evaluate(
        numbers.parse_plain_decimal("x", DoubleType()), double_cases, "string"
    ) == list(double_cases.values())


def test_round_to_int_rounds_half_away_from_zero(evaluate):
    cases = {
        0.5: 1,
        2.5: 3,
        -2.5: -3,
        math.nextafter(0.5, 0): 0,
        math.nextafter(2.5, 0): 2,
        2**31 - 0.6: 2**31 - 1,
    }
    cases |= dict.fromkeys([2**31 - 0.5, NAN, INF, None])
    assert evaluate(numbers.round_to_int("x"), cases, "double") == list(cases.values())


def test_column_names_can_contain_dots_and_backticks(spark):
    df = spark.createDataFrame([(1.0,), (NAN,)], ["a.`b"])
    assert [row[0] for row in df.select(numbers.finite_or_null("a.`b")).collect()] == [
        1.0,
        None,
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [(linear_rank, [1, 3.25, 7.75, 10]), (plotting_rank, [1, 2.95, 8.05, 10])],
)
def test_quantiles_of_sorted_array_match_known_values(evaluate, rule, expected):
    quantiles = array(
        *(quantile_of_sorted(col("x"), p, rule) for p in (0, 0.25, 0.75, 1))
    )
    assert evaluate(quantiles, [list(range(1, 11)), []], "array<double>") == [
        pytest.approx(expected),
        [None] * 4,
    ]


def test_normal_cdf_is_accurate_to_double_precision(evaluate):
    points = [step / 4 for step in range(-40, 41)] + [-1e300, 1e300]
    expected = [NormalDist().cdf(z) for z in points]
    assert evaluate(standard_normal_cdf(col("x")), points, "double") == pytest.approx(
        expected, abs=1e-15, rel=0
    )
    assert evaluate(
        normal_survival(1.0, lit(0.0), col("x")), [0.0, None], "double"
    ) == [None, None]


def test_class_scores_are_numerically_stable_for_extreme_logits(evaluate):
    logits = [[1000.0, 1000.0, -1000.0], [0.0, math.log(3), 0.0]]
    assert evaluate(arrays.softmax("x"), logits, "array<double>") == [
        [0.5, 0.5, 0],
        pytest.approx([0.2, 0.6, 0.2]),
    ]
    assert evaluate(arrays.argmax("x"), logits, "array<double>") == [0, 1]
    losses = evaluate(arrays.cross_entropy("x", lit(2)), logits, "array<double>")
    assert losses == pytest.approx([2000 + math.log(2), math.log(5)])


def test_constant_column_has_zero_std_and_null_correlation_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", lit(0.1))
    stats = df.agg(population_std("x"), pearson("x", "id"), pearson("id", "id")).first()
    assert tuple(stats) == (0, None, pytest.approx(1))
