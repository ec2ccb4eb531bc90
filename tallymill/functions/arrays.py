"""Expressions over short arrays: class scores, and bounded samples such as bootstrap replicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    exp,
    get,
    lit,
    log,
    transform,
)

from tallymill.functions.columns import ColumnOrName, as_column


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(as_column(values), lit(0.0), lambda acc, x: acc + x)


def argmax(values: ColumnOrName) -> Column:
    """Return the 0-based index of the largest element, taking the first on ties."""
    values = as_column(values)
    return (array_position(values, array_max(values)) - 1).cast("int")


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to class probabilities using a numerically stable softmax."""
    return _let(
        _shifted_exp(logits),
        lambda exps: _let(array_sum(exps), lambda total: _divide_elements(exps, total)),
    )


def cross_entropy(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the negative log probability of the 0-based ``label``. Stays finite even if the probability underflows."""
    logits = as_column(logits)
    return (
        array_max(logits)
        - get(logits, as_column(label))
        + log(array_sum(_shifted_exp(logits)))
    )


def _shifted_exp(logits: ColumnOrName) -> Column:
    logits = as_column(logits)
    return _let(
        array_max(logits),
        lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
    )


def _divide_elements(values: Column, divisor: Column) -> Column:
    return transform(values, lambda value: value / divisor)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]
