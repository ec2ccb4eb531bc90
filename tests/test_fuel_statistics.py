"""Test the fuel study's descriptive statistics and distribution fits against SQL or brute-force references."""

from statistics import NormalDist

import numpy as np
import pytest

from tallymill.plans.fuel import queries, sql
from tallymill.plans.fuel.ingest import MEASURES
from tests.brute_force import fit_lognormal_location, lowess
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_queries_with_sql,
    read_pandas,
)


def read_mpg_values(data_dir):
    return read_pandas(data_dir, "vehicles").mpg.dropna().to_numpy()


def expected_fit_error_rows(values, cdf):
    lo, hi = values.min(), values.max()
    observed = np.bincount(
        np.minimum(11 * (values - lo) / (hi - lo), 10).astype(int), minlength=11
    ) / len(values)
    edge_cdf = np.array([cdf(edge) for edge in np.linspace(lo, hi, 12)])
    errors = (
        np.abs(np.diff(edge_cdf) - observed).sum(),
        np.abs(edge_cdf[1:] - observed.cumsum()).sum(),
    )
    return [
        (*row, *errors)
        for row in zip(
            range(11), observed, observed.cumsum(), np.diff(edge_cdf), edge_cdf[1:]
        )
    ]


@pytest.mark.parametrize("name", list_queries_with_sql(queries, sql))
def test_query_matches_sql(spark, any_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, any_dir), getattr(sql, name.upper()), any_dir
    )


def test_approximate_quantiles_are_within_rank_error(spark, any_dir):
    columns = dict(read_pandas(any_dir, "vehicles").items()) | dict(
        read_pandas(any_dir, "artist_catalog").items()
    )
    rows = queries.approximate_quantiles(spark, any_dir).collect()
    assert len(rows) == 5 * (len(MEASURES) + 2)
    for name, per_mille, n, quantile in rows:
        values = columns[name].dropna()
        assert n == len(values) and (quantile is None) == (n == 0)
        if n:
            assert (values < quantile).sum() <= (per_mille + 1) * n / 1000 + 1
            assert (values <= quantile).sum() >= (per_mille - 1) * n / 1000 - 1


def test_normal_probabilities_match_standard_library(spark, any_dir):
    vehicles = read_pandas(any_dir, "vehicles").dropna(subset="mpg")
    groups = {"all": vehicles.mpg} | {
        str(int(origin)): group for origin, group in vehicles.groupby("origin").mpg
    }
    expected = []
    for name, mpg in groups.items():
        if mpg.nunique() > 1:
            model = NormalDist(mpg.mean(), mpg.std(ddof=0))
            estimates = (
                1 - model.cdf(30),
                *np.diff([model.cdf(edge) for edge in (15, 20, 25)]),
                model.inv_cdf(0.1),
            )
            expected.append((name, len(mpg), model.mean, model.stdev, *estimates))
        elif len(mpg):
            expected.append((name, len(mpg), mpg.mean(), 0.0, None, None, None, None))
    assert_same_rows(queries.normal_probabilities(spark, any_dir), expected)


def test_normal_and_uniform_fit_errors_match_reference(spark, varied_dir):
    values = read_mpg_values(varied_dir)
    cdfs = {
        "normal": NormalDist(values.mean(), values.std()).cdf,
        "uniform": lambda x: (x - values.min()) / np.ptp(values),
    }
    expected = [
        (name, *row)
        for name, cdf in cdfs.items()
        for row in expected_fit_error_rows(values, cdf)
    ]
    assert_same_rows(queries.normal_uniform_fit_error(spark, varied_dir), expected)


def test_lognormal_fit_location_matches_grid_search(spark, varied_dir):
    values = read_mpg_values(varied_dir)
    curve = queries.lognormal_fit(spark, varied_dir).collect()
    loc = curve[0].loc
    assert abs(loc - fit_lognormal_location(values)) < 1e-5 * np.ptp(values)
    model = NormalDist(np.log(values - loc).mean(), np.log(values - loc).std())
    points = enumerate(np.linspace(values.min(), values.max(), 100))
    parameters = model.stdev, loc, np.exp(model.mean)
    assert_same_rows(
        curve,
        [
            (point, x, model.pdf(np.log(x - loc)) / (x - loc), *parameters)
            for point, x in points
        ],
    )
    errors = expected_fit_error_rows(values, lambda x: model.cdf(np.log(x - loc)))
    assert_same_rows(queries.lognormal_fit_error(spark, varied_dir), errors, 1e-7)


@pytest.mark.parametrize(
    "name", ["normal_uniform_fit_error", "lognormal_fit", "lognormal_fit_error"]
)
def test_distribution_fit_is_empty_for_constant_values(spark, degenerate_dir, name):
    assert getattr(queries, name)(spark, degenerate_dir).collect() == []
