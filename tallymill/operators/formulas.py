"""Linear models specified by R-style formulas, such as ``mpg ~ weight + horsepower:weight``.

Formulas are parsed by Spark's ``RFormula``, so its full syntax is supported: ``a*b`` and ``(a + b + c)^2`` for terms
and their interactions, ``.`` for all other numeric columns and ``- a`` to exclude a term. The resolved terms are
evaluated as column expressions, and their sums of cross-products are used to fit all formulas together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.errors import PySparkException
from pyspark.ml.feature import RFormula
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tallymill.functions.aggregates import elementwise_sum
from tallymill.functions.columns import as_column, quoted
from tallymill.functions.numbers import all_finite
from tallymill.operators.regression import (
    CentredFormula,
    Formula,
    LinearModel,
    compute_fit_metrics,
    term_value,
)
from tallymill.runtime.parallel import map_concurrently
from tallymill.runtime.sizes import create_small_df
from tallymill.sources.tables import Results

_COEFFICIENTS_NAME = "coefficients"


def resolve_formula(df: DataFrame, text: str) -> Formula:
    """Parse the formula in ``text`` and resolve it against the numeric columns of ``df``, without reading any rows.

    Raises ValueError if it is malformed, references an unknown or non-numeric column, or removes the intercept.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    target = text.partition("~")[0].strip()
    if target not in numeric_columns:
        raise ValueError(
            f"the response of {text!r} is not among the numeric columns {numeric_columns}"
        )
    empty_df = create_small_df(
        df.sparkSession,
        [],
        ", ".join(f"{quoted(name)} double" for name in numeric_columns),
    )
    try:
        formula_model = RFormula(
            formula=text, featuresCol="_design", labelCol="_response"
        ).fit(empty_df)
        design_metadata = (
            formula_model.transform(empty_df).schema["_design"].metadata["ml_attr"]
        )
    except PySparkException as error:
        raise ValueError(
            f"{text!r} is no formula over the numeric columns {numeric_columns}"
        ) from error
    if "hasIntercept=false" in str(formula_model):
        raise ValueError(f"{text!r} removes the intercept, which every model has")
    return Formula(
        target,
        tuple(
            term["name"] for term in design_metadata.get("attrs", {}).get("numeric", [])
        ),
    )


@dataclass(frozen=True)
class FormulaModels:
    """Formula strings (``texts``) and their least-squares ``models``, both keyed by a model ID starting at 1."""

    texts: Mapping[int, str]
    models: Mapping[int, LinearModel]

    @classmethod
    def fit(cls, df: DataFrame, texts: Sequence[str]) -> FormulaModels:
        """Fit each formula on the rows where all the columns it references are finite.

        Formulas with the same response share two passes over the data: one for the means and one for the sums.
        """
        formulas = map_concurrently(
            df.sparkSession, partial(resolve_formula, df), texts
        )
        models = {}
        for target in {formula.target for formula in formulas}:
            models |= _fit_on_complete_cases(
                df, [formula for formula in formulas if formula.target == target]
            )
        return cls(
            dict(enumerate(texts, 1)),
            {model_id: models[formula] for model_id, formula in enumerate(formulas, 1)},
        )

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, ``design`` vector, ``predicted`` value and ``residual`` per row and ``model``.

        The design vector is 1 for the intercept, followed by the terms in formula order. The prediction and residual
        are null if a predictor is missing or the fit is not unique. The residual is also null if the response is missing.
        """
        prediction_structs = (
            struct(
                lit(model_id).alias("model"),
                array(lit(1.0), *map(term_value, model.formula.terms)).alias("design"),
                model.prediction().alias("predicted"),
                when(all_finite([model.formula.target]), model.residual()).alias(
                    "residual"
                ),
            )
            for model_id, model in self.models.items()
        )
        return df.select(*map(as_column, keep), inline(array(*prediction_structs)))

    def save(self, store: Results) -> None:
        """Write the ``coefficients`` and ``figures`` (fit metrics) tables, each including the formula text."""
        spark = store.spark
        formulas_df = create_small_df(
            spark, self.texts.items(), "model int, formula string"
        )
        coefficient_dfs = (
            model.to_table(spark).withColumn("model", lit(model_id))
            for model_id, model in self.models.items()
        )
        outputs = {
            _COEFFICIENTS_NAME: reduce(DataFrame.union, coefficient_dfs),
            "figures": compute_fit_metrics(spark, self.models),
        }
        store.write_all(
            **{
                name: formulas_df.join(table, "model").coalesce(1)
                for name, table in outputs.items()
            }
        )

    @classmethod
    def load(cls, store: Results) -> FormulaModels:
        """Load the models written by :meth:`save`."""
        rows = store.read(_COEFFICIENTS_NAME).collect()
        texts = dict(sorted((row.model, row.formula) for row in rows))
        return cls(
            texts,
            {
                model_id: LinearModel.from_rows(
                    [row for row in rows if row.model == model_id]
                )
                for model_id in texts
            },
        )


def _fit_on_complete_cases(
    df: DataFrame, formulas: Sequence[Formula]
) -> dict[Formula, LinearModel]:
    """Aggregate rows once by the set of formulas they are complete for, then merge the partial sums to fit each formula."""
    combined = Formula.covering(formulas)
    formula_indices = (
        when(all_finite([formula.target, *formula.predictors]), index)
        for index, formula in enumerate(formulas)
    )
    tagged_df = df.withColumn("_users", array_compact(array(*formula_indices)))
    centred = CentredFormula.of(tagged_df.filter(size("_users") > 0), combined)
    partial_sums = (
        centred.with_variables(tagged_df)
        .groupBy("_users")
        .agg(centred.sums().alias("sums"))
    )
    per_formula = partial_sums.select(explode("_users").alias("index"), "sums").groupBy(
        "index"
    )
    totals = dict(per_formula.agg(elementwise_sum("sums", centred.n_sums)).collect())
    return {
        formula: centred.solve(
            formula, np.array([totals.get(index, [None] * centred.n_sums)], np.float64)
        )
        for index, formula in enumerate(formulas)
    }
