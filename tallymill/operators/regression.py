"""Define, fit, apply, evaluate and compare linear regression models."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, sqrt, struct, when

from tallymill.functions.aggregates import population_std
from tallymill.functions.columns import as_column, quoted
from tallymill.functions.numbers import all_finite, divide_if_positive
from tallymill.operators import least_squares
from tallymill.operators.ranking import with_row_number
from tallymill.runtime.sizes import create_small_df

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Formula:
    """A regression of ``target`` on an intercept and ``terms``, each a column name or an interaction ``a:b``."""

    target: str
    terms: tuple[str, ...]

    @property
    def predictors(self) -> list[str]:
        """The distinct columns referenced by the terms."""
        return list(
            dict.fromkeys(name for term in self.terms for name in term.split(":"))
        )

    @property
    def coefficient_names(self) -> list[str]:
        """The coefficient names, starting with the intercept."""
        return [INTERCEPT, *self.terms]

    @property
    def size(self) -> int:
        """The number of coefficients, which is also the number of :meth:`variables`."""
        return len(self.terms) + 1

    @classmethod
    def covering(cls, formulas: Collection[Formula]) -> Formula:
        """Return a formula with the union of the terms in ``formulas``, which must share a target."""
        (target,) = {formula.target for formula in formulas}
        return cls(
            target,
            tuple(
                dict.fromkeys(term for formula in formulas for term in formula.terms)
            ),
        )

    def plus(self, *terms: str) -> Formula:
        """Return a copy with ``terms`` appended."""
        return Formula(self.target, self.terms + terms)

    def replacing(self, old: str, new: str) -> Formula:
        """Return a copy with the term ``old`` replaced by ``new``."""
        return Formula(
            self.target, tuple(new if term == old else term for term in self.terms)
        )

    def variables(self) -> list[Column]:
        """Return a column expression for each term, followed by the target."""
        return [term_value(term) for term in (*self.terms, self.target)]

    def complete_rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows where the target and all predictors are finite."""
        return df.filter(all_finite([self.target, *self.predictors]))


@dataclass(frozen=True)
class CentredFormula:
    """A formula and the means used to centre its variables before summing cross-products."""

    formula: Formula
    centre: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, formula: Formula) -> CentredFormula:
        """Centre ``formula`` on the mean of each variable's finite values, computed in a single pass."""
        means = df.agg(
            *(avg(when(F.abs(value) < np.inf, value)) for value in formula.variables())
        ).first()
        return cls(formula, tuple(mean or 0.0 for mean in means))

    @property
    def n_sums(self) -> int:
        """The length of the :meth:`sums` array."""
        return least_squares.n_sums(self.formula.size)

    @property
    def names(self) -> list[str]:
        """The names of the columns added by :meth:`with_variables`."""
        return [f"_variable_{index}" for index in range(self.formula.size)]

    def with_variables(self, df: DataFrame) -> DataFrame:
        """Add a mean-centred column for each variable."""
        column_specs = zip(
            self.names, self.formula.variables(), self.centre, strict=True
        )
        return df.withColumns(
            {name: variable - mean for name, variable, mean in column_specs}
        )

    def sums(self) -> Column:
        """Return the aggregate that sums cross-products. Requires the columns from :meth:`with_variables`."""
        return least_squares.sum_of_products(self.names)

    def narrowed(self, formula: Formula) -> tuple[CentredFormula, list[int]]:
        """Return the centred formula for a subset of the terms, and the indices of its sums in :meth:`sums`."""
        variable_indices = [
            *map(self.formula.terms.index, formula.terms),
            len(self.formula.terms),
        ]
        sum_indices = least_squares.get_sum_indices(self.formula.size, variable_indices)
        return (
            CentredFormula(
                formula, tuple(self.centre[index] for index in variable_indices)
            ),
            sum_indices,
        )

    def solve(self, formula: Formula, sums: np.ndarray) -> LinearModel:
        """Fit a formula that uses a subset of the terms, given one collected row of :meth:`sums`."""
        centred, sum_indices = self.narrowed(formula)
        matrix = least_squares.to_matrices(sums[:, sum_indices], formula.size)
        solution = least_squares.solve(matrix)
        n, sse, sst = (
            stat.item() for stat in least_squares.compute_errors(matrix, solution)
        )
        if np.isnan(solution).any():
            return LinearModel(formula, None, n, None, sst)
        coefficients = least_squares.uncentre_coefficients(
            solution, np.array(centred.centre)
        )[0]
        return LinearModel(formula, tuple(coefficients.tolist()), n, sse, sst)

    def fit(self, train_sums: Column, test_sums: Column | None = None) -> Column:
        """See :func:`least_squares.fit_from_sums`."""
        return least_squares.fit_from_sums(
            self.formula.size, lit(list(self.centre)), train_sums, test_sums
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted on ``n`` rows. ``coefficients`` and ``sse`` are None if there is no unique solution."""

    formula: Formula
    coefficients: tuple[float, ...] | None
    n: int
    sse: float | None
    sst: float

    def prediction(self) -> Column:
        """Return the predicted value, or null if any predictor is missing."""
        if self.coefficients is None:
            return lit(None).cast("double")
        intercept, *slopes = self.coefficients
        weighted_terms = (
            slope * term_value(term)
            for slope, term in zip(slopes, self.formula.terms, strict=True)
        )
        return when(all_finite(self.formula.predictors), sum(weighted_terms, intercept))

    def residual(self) -> Column:
        """Return the target minus the prediction."""
        return as_column(self.formula.target) - self.prediction()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` with its ``coefficient`` and the metadata needed by :meth:`from_table`."""
        coefficients = self.coefficients or [None] * self.formula.size
        rows = [
            (term, coefficient, self.n, index, self.formula.target, self.sse, self.sst)
            for index, (term, coefficient) in enumerate(
                zip(self.formula.coefficient_names, coefficients, strict=True)
            )
        ]
        schema = "term string, coefficient double, n bigint, place int, target string, sse double, sst double"
        return create_small_df(spark, rows, schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        """Load a model from the output of :meth:`to_table`."""
        return cls.from_rows(df.collect())

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> LinearModel:
        """Load a model from the collected rows of :meth:`to_table`."""
        rows = sorted(rows, key=lambda row: row.place)
        first = rows[0]
        coefficients = (
            None
            if first.coefficient is None
            else tuple(row.coefficient for row in rows)
        )
        formula = Formula(first.target, tuple(row.term for row in rows[1:]))
        return cls(formula, coefficients, first.n, first.sse, first.sst)


def term_value(term: str) -> Column:
    """Return a column, or the product of the columns in an interaction ``a:b``, as a double."""
    return expr(" * ".join(f"double({quoted(name)})" for name in term.split(":")))


def fit_linear_model(df: DataFrame, formula: Formula) -> LinearModel:
    """Fit an ordinary least squares model on the complete rows."""
    return fit_linear_models(df, [formula])[0]


def fit_linear_models(df: DataFrame, formulas: Sequence[Formula]) -> list[LinearModel]:
    """Fit formulas with a shared target from one cross-product aggregation over the rows complete for all of them."""
    combined = Formula.covering(formulas)
    complete_df = combined.complete_rows(df)
    centred = CentredFormula.of(complete_df, combined)
    sums = np.array(
        centred.with_variables(complete_df).agg(centred.sums()).first(), np.float64
    )
    return [centred.solve(formula, sums) for formula in formulas]


def fit_by_group(
    df: DataFrame, formula: Formula, by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Fit one model per group and return its ``n``, ``coefficients`` and ``sigma``.

    The estimates are null for groups with fewer than ``min_rows`` rows or no unique solution. Groups are partially
    aggregated before the shuffle, so skewed group sizes are not a problem.
    """
    variables = formula.variables()
    sums_df = (
        formula.complete_rows(df)
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            array(*map(avg, variables)).alias("centre"),
            least_squares.sum_of_products_about_mean(variables).alias("sums"),
        )
    )
    fitted_df = sums_df.withColumn(
        "fit", least_squares.fit_from_sums(formula.size, col("centre"), col("sums"))
    )
    fit = when(col("n") >= min_rows, col("fit"))
    sigma = error_metrics(fit["train"], formula.size)["sigma"]
    return fitted_df.select(
        *by, "n", fit["coefficients"].alias("coefficients"), sigma.alias("sigma")
    )


def error_metrics(errors: Column, n_coefficients: Column | int) -> dict[str, Column]:
    """Compute goodness-of-fit metrics from a struct of ``n``, ``sse`` and ``sst``. Undefined metrics are null."""
    n, sse = errors["n"], errors["sse"]
    unexplained_fraction = divide_if_positive(sse, errors["sst"])
    return {
        "rmse": sqrt(divide_if_positive(sse, n)),
        "sigma": sqrt(divide_if_positive(sse, n - n_coefficients)),
        "r_squared": 1 - unexplained_fraction,
        "adjusted_r_squared": 1
        - divide_if_positive(unexplained_fraction * (n - 1), n - n_coefficients),
    }


def evaluate(df: DataFrame, model: LinearModel) -> DataFrame:
    """Evaluate the model on the complete rows of ``df``, returning one row with ``n`` and :func:`error_metrics`."""
    n = count("*")
    errors = struct(
        n.alias("n"),
        F.sum(model.residual() ** 2).alias("sse"),
        (population_std(model.formula.target) ** 2 * n).alias("sst"),
    )
    totals_df = model.formula.complete_rows(df).agg(
        n.alias("n"), errors.alias("errors")
    )
    return totals_df.withColumns(error_metrics(col("errors"), model.formula.size)).drop(
        "errors"
    )


def compute_fit_metrics(
    spark: SparkSession, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Return the row count ``n``, coefficient count ``p`` and :func:`error_metrics` for each ``model`` ID."""
    rows = [
        (model_id, model.n, model.formula.size, model.sse, model.sst)
        for model_id, model in models.items()
    ]
    stats_df = create_small_df(
        spark, rows, "model int, n bigint, p int, sse double, sst double"
    )
    return stats_df.withColumns(
        error_metrics(struct("n", "sse", "sst"), col("p"))
    ).drop("sse", "sst")


def compare_formulas(df: DataFrame, formulas: Mapping[int, Formula]) -> DataFrame:
    """Fit all formulas on the same rows and return their metrics from :func:`compute_fit_metrics`."""
    models = fit_linear_models(df, list(formulas.values()))
    return compute_fit_metrics(
        df.sparkSession, dict(zip(formulas, models, strict=True))
    )


def residuals_by_predictor(
    df: DataFrame, key: str, model: LinearModel, predictors: Sequence[str]
) -> DataFrame:
    """Return residuals in long format, with one row per complete input row and ``predictor``.

    ``position`` is the row number within each predictor, ordered by ``value`` with ``key`` as the tiebreaker.
    ``max_abs_residual`` is the same on every row so that all residual plots can share a scale.
    """
    residuals_df = model.formula.complete_rows(df).withColumn(
        "residual", model.residual()
    )
    max_abs = residuals_df.agg(F.max(F.abs("residual"))).first()[0]
    wide_df = residuals_df.select(
        key, "residual", *(term_value(name).alias(name) for name in predictors)
    )
    long_df = wide_df.unpivot([key, "residual"], None, "predictor", "value")
    return with_row_number(long_df, ["value", key], by=["predictor"]).select(
        "predictor",
        key,
        "position",
        "value",
        "residual",
        lit(max_abs).cast("double").alias("max_abs_residual"),
    )
