"""Audit how document filters interact by counting what each one removes under every possible ordering.

The ordering changes which filter a removal is attributed to, but not which filters a document fails. The corpus is
therefore aggregated once into counts per set of failed filters, and all orderings are evaluated on that small table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    instr,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sha2,
    split,
    substring,
    unhex,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.llm.documents import NULL_ID_SENTINEL, restore_null_id, sanitize_text
from tallymill.llm.term_matrix import TermMatrix
from tallymill.operators.joins import skew_join
from tallymill.runtime.scratch import materialize

# Seven filters already have 5,040 permutations.
MAX_FILTERS = 7


@dataclass(frozen=True)
class QualityFilters:
    """Document quality filters: A (too short), B (repetitive), C (too much uppercase), D (symbols) and E (duplicate).

    Attributes:
        min_words: minimum word count to pass A.
        min_distinct_percent: minimum percentage of distinct words to pass B.
        max_capital_percent: maximum percentage of code points in the range A-Z to pass C.
        symbols: regular expression; any match fails D.
    """

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "[#$%&*|]"

    def failures(
        self,
        docs: DataFrame,
        group_column: ColumnOrName,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, its group as ``part``, and the failure flags ``A`` to ``E``.

        A and B use the row sum and nonzero count from the document-term matrix. A row is a duplicate if any row with a
        smaller id has the same text by SHA-256: rows with equal ids are not duplicates of each other, and null ids sort
        last. Null text and group values are treated as empty, text is never truncated, and repeated rows are preserved.
        All other columns are ignored, regardless of name.
        """
        text = sanitize_text(text_column)
        n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
        flagged = docs.select(
            coalesce(as_column(id_column).cast("long"), lit(NULL_ID_SENTINEL)).alias(
                "doc_id"
            ),
            sanitize_text(group_column).alias("part"),
            (
                100 * n_uppercase > self.max_capital_percent * length(text).cast("long")
            ).alias("C"),
            text.rlike(self.symbols).alias("D"),
            unhex(sha2(text, 256)).alias("digest"),
            text.alias("text"),
        )
        doc_stats = materialize(TermMatrix.build(flagged).row_figures())
        id_ranges = doc_stats.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        duplicate_groups = id_ranges.filter("first_id < last_id").drop("last_id")
        return skew_join(doc_stats, duplicate_groups, ["digest"], "left").select(
            restore_null_id("doc_id").alias("doc_id"),
            "part",
            (col("n_words") < self.min_words).alias("A"),
            (
                100 * col("n_distinct_words")
                < self.min_distinct_percent * col("n_words")
            ).alias("B"),
            "C",
            "D",
            (col("first_id") < col("doc_id")).eqNullSafe(True).alias("E"),
        )


def audit_quality_filters(
    docs: DataFrame,
    labels: DataFrame,
    group_column: ColumnOrName = "lang",
    filters: QualityFilters = QualityFilters(),
) -> DataFrame:
    """Run :func:`audit_orders` on the five quality filters, with ``good_lost`` and ``toxic_lost`` removal counts.

    A document is good if any of its rows in ``labels`` has ``quality`` = 1, and toxic if any has ``toxic`` = 1.
    Unlabelled documents and documents with a null id are neither.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    labelled = filters.failures(docs, group_column).join(
        doc_labels.filter("good OR toxic"), "doc_id", "left"
    )
    removal_metrics = {"good_lost": col("good"), "toxic_lost": col("toxic")}
    return audit_orders(
        labelled, {name: col(name) for name in "ABCDE"}, "part", removal_metrics
    )


def audit_orders(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_column: ColumnOrName,
    removal_metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count rows per ``part``, ``filter_order`` and ``step``, including zeros. Filter names must be single letters.

    ``kept`` counts rows that pass every filter through this step, and ``removed`` counts rows dropped at this step.
    ``redundant`` counts rows that fail this filter but were dropped earlier, and ``unique_fails`` counts rows that fail
    only this filter. Each entry in ``removal_metrics`` counts the removed rows that match its condition. ``shapley``
    sums the filter's removals over all orderings, which equals its Shapley value times the number of orderings.
    Null conditions are treated as false, and empty input returns no rows.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS or not all(
        len(name) == 1 and name.isalpha() for name in fail_conditions
    ):
        raise ValueError(f"name one to {MAX_FILTERS} filters by a letter each")
    removal_metrics = removal_metrics or {}
    failed = concat_ws(
        "", *(when(condition, name) for name, condition in fail_conditions.items())
    ).alias("failed")
    failure_counts = df.groupBy(as_column(group_column).alias("part"), failed).agg(
        count("*").alias("n"),
        *(
            count_if(condition).alias(name)
            for name, condition in removal_metrics.items()
        ),
    )
    orderings = split(lit(" ".join(map("".join, permutations(fail_conditions)))), " ")
    steps = failure_counts.withColumn("filter_order", explode(orderings))
    steps = steps.withColumn(
        "step", explode(sequence(lit(1), lit(len(fail_conditions))))
    )

    step = col("step")
    current_filter = substring("filter_order", col("step"), 1)
    failing_steps = (
        when(col("failed").contains(name), instr("filter_order", name))
        for name in fail_conditions
    )
    removal_step = least(*failing_steps, lit(len(fail_conditions) + 1))

    def sum_if(condition: Column, count_column: str = "n") -> Column:
        return F.sum(when(condition, as_column(count_column)).otherwise(0))

    audit = steps.groupBy("part", "filter_order", "step").agg(
        sum_if(removal_step > step).alias("kept"),
        sum_if(removal_step == step).alias("removed"),
        sum_if((removal_step < step) & col("failed").contains(current_filter)).alias(
            "redundant"
        ),
        sum_if(col("failed") == current_filter).alias("unique_fails"),
        *(sum_if(removal_step == step, name).alias(name) for name in removal_metrics),
    )
    return audit.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", current_filter))
    )
