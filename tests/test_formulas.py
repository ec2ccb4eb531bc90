"""Test formula strings against Spark's RFormula design vectors and NumPy reference fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import RFormula

from tallymill.cli import main
from tallymill.operators.formulas import FormulaModels, resolve_formula
from tallymill.operators.regression import Formula
from tallymill.plans.fuel.models import CANDIDATE_FORMULAS, FORMULA_TEXTS
from tests.brute_force import design, least_squares
from tests.support import INF, NAN, assert_same_rows


@pytest.fixture
def table(spark):
    return spark.range(1, 30).selectExpr(
        "id AS y", "id % 3 AS a", "sin(id) AS b", "sqrt(id) AS c", "'text' AS name"
    )


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("y~b:a+a", ("b:a", "a")),
        (" y ~\tc + a : b +c ", ("c", "a:b")),
        ("y ~ a * b", ("a", "b", "a:b")),
        ("y ~ . - b + a:b:c", ("a", "c", "a:b:c")),
    ],
)
def test_preserves_term_order_and_matches_rformula_design(table, text, terms):
    assert resolve_formula(table, text) == Formula("y", terms)
    rformula_rows = (
        RFormula(formula=text).fit(table.drop("name")).transform(table).collect()
    )
    design_df = (
        FormulaModels.fit(table, [text]).apply(table, ["y"]).select("y", "design")
    )
    assert_same_rows(
        design_df, [(row.y, [1.0, *row.features.toArray()]) for row in rformula_rows]
    )


@pytest.mark.parametrize(
    "text",
    ["z ~ a", "y ~ a + z", "y ~ a:z", "y ~ name", "y ~ a +", "y", "a + b", "y ~ a - 1"],
)
def test_rejects_unknown_columns_and_malformed_formulas(table, text):
    with pytest.raises(ValueError):
        resolve_formula(table, text)


def test_each_formula_is_fitted_on_its_own_complete_rows(spark, results, tmp_path):
    rows = pd.DataFrame(
        np.random.default_rng(0).normal(size=(60, 3)), columns=["y", "a", "b"]
    ).assign(none=NAN)
    rows.loc[:9, "a"], rows.loc[5:19, "b"], rows.loc[50:, "y"], rows["twice"] = (
        NAN,
        INF,
        -INF,
        2 * rows.a,
    )
    rows.to_parquet(tmp_path / "rows.parquet")
    formulas = ["y ~ a", "y ~ b + a:b", "b ~ y", "y ~ 1", "y ~ a + twice", "y ~ none"]
    main(["regress", str(tmp_path / "rows.parquet"), results.folder, *formulas])
    saved = FormulaModels.load(results)
    assert (
        list(saved.texts.values()) == formulas
        and saved.models[5].coefficients is saved.models[6].coefficients is None
    )
    for model in list(saved.models.values())[:4]:
        target = model.formula.target
        terms = model.formula.terms
        complete_rows = rows[
            np.isfinite(rows[[target, *model.formula.predictors]]).all(axis=1)
        ]
        assert model.n == len(complete_rows) and np.allclose(
            model.coefficients,
            least_squares(design(complete_rows, terms), complete_rows[target]),
        )
