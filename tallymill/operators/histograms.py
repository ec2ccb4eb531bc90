"""Compute per-group histograms of the finite ``value`` column, with one row per bin, including empty bins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    try_element_at,
    when,
)

from tallymill.functions.columns import optimizer_barrier
from tallymill.functions.numbers import finite_or_null, floor_div, truncate
from tallymill.functions.quantile_rules import plotting_rank
from tallymill.operators.cleaning import BY_COLUMN, unpivot_finite_values
from tallymill.operators.joins import skew_join
from tallymill.operators.quantiles import count_values, summarize_counts
from tallymill.runtime.parallel import get_shuffle_partitions
from tallymill.runtime.sizes import broadcast_if_small

_BINS_PER_ROW = 100_000


def equal_width_bins(
    values: DataFrame, n_bins: int, by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Split each group's range into ``n_bins`` equal-width bins, with densities and the cumulative distribution."""
    unit_counts = values.withColumn("n_values", lit(1))
    histogram = _count_bins(
        unit_counts,
        _compute_group_ranges(values, by),
        by,
        equal=_equal_width_layout(lit(n_bins)),
    )
    return _with_distribution(
        histogram.withColumn("bin", col("bin").cast("int")), by
    ).drop("resolution")


def freedman_diaconis_bins(
    values: DataFrame, by: Sequence[str] = BY_COLUMN, whole_widths: bool = True
) -> DataFrame:
    """Compute a histogram with bin width 2 IQR / cbrt(n), from the floor of the minimum up to the maximum.

    If ``whole_widths`` is set, the width is truncated to an integer. A zero width falls back to 1.
    """
    counts = count_values(values, by)
    return _count_bins(
        counts, _compute_fd_layout(counts, by, whole_widths), by, fd=col("fd")
    ).drop("resolution")


def build_multi_resolution_bins(
    values: DataFrame, by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Compute the Freedman-Diaconis histogram (``fd``) and two equal-width histograms.

    Their bin counts are half (``fewer``) and twice (``more``) the number of ``fd`` bin edges.
    """
    counts = count_values(values, by)
    n_edges = col("fd.n_bins") + 1
    layouts = {
        "fd": col("fd"),
        "fewer": _equal_width_layout(floor_div(n_edges, 2)),
        "more": _equal_width_layout(2 * n_edges),
    }
    return _count_bins(
        counts, _compute_fd_layout(counts, by, whole_widths=True), by, **layouts
    )


def bin_by_edges(
    values: DataFrame, edges: Sequence[float], by: Sequence[str] = BY_COLUMN
) -> DataFrame:
    """Like :func:`equal_width_bins`, but with explicit ascending ``edges``. Out-of-range values are excluded."""
    if len(edges) < 2 or any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError("edges must be at least two strictly ascending numbers")
    value = col("value")
    bounds = lit([float(edge) for edge in edges])
    assigned_bin = size(
        F.filter(F.slice(bounds, 2, len(edges) - 2), lambda edge: edge <= value)
    )
    bin_counts = (
        values.filter(value.between(edges[0], edges[-1]))
        .groupBy(*by, assigned_bin.alias("bin"))
        .count()
    )
    group_counts = bin_counts.groupBy(*by).agg(
        F.sum("count").alias("n"),
        map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
    )
    bin_index = col("bin")
    n_values = coalesce(try_element_at("counts", bin_index), lit(0))
    histogram = group_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(len(edges) - 2)))
    ).select(
        *by,
        "bin",
        bounds[bin_index].alias("lower_edge"),
        (bounds[bin_index + 1] - bounds[bin_index]).alias("width"),
        n_values.alias("n_values"),
        (n_values / col("n")).alias("share"),
    )
    return _with_distribution(histogram, by)


def joint_bins(df: DataFrame, columns: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Return the non-empty 2-D histogram cells for every column pair. A self-pair gives the column's 1-D histogram."""
    columns = sorted(columns)
    layouts = _compute_group_ranges(
        unpivot_finite_values(df, columns), BY_COLUMN
    ).select("column_name", _equal_width_layout(lit(n_bins)))
    layout_by_column = dict(layouts.collect())

    def assign_bin(name: str) -> Column:
        if name not in layout_by_column:
            return lit(None).cast("int")
        value = finite_or_null(name)
        return when(
            value.isNotNull(), _bin_index(value, *map(lit, layout_by_column[name]))
        ).cast("int")

    indices_a, indices_b = (
        lit(list(indices))
        for indices in zip(*combinations_with_replacement(range(len(columns)), 2))
    )
    pair, names = col("pair"), lit(columns)
    binned = df.select(array(*map(assign_bin, columns)).alias("bins"))
    cells = binned.withColumn(
        "pair", explode(sequence(lit(0), size(indices_a) - 1))
    ).select(
        "pair",
        col("bins")[indices_a[pair]].alias("bin_a"),
        col("bins")[indices_b[pair]].alias("bin_b"),
    )
    counts = cells.dropna().groupBy("pair", "bin_a", "bin_b").agg(count("*").alias("n"))
    return counts.select(
        names[indices_a[pair]].alias("column_a"),
        names[indices_b[pair]].alias("column_b"),
        "bin_a",
        "bin_b",
        "n",
    )


def _compute_group_ranges(values: DataFrame, by: Sequence[str]) -> DataFrame:
    return values.groupBy(*by).agg(
        count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )


def _layout(
    start: Column, span: Column, bins_per_span: Column, n_bins: Column
) -> Column:
    """Define bins of width ``span / bins_per_span``, storing the two separately to avoid rounding errors at bin edges."""
    return struct(
        start.alias("start"),
        span.alias("span"),
        bins_per_span.cast("long").alias("bins_per_span"),
        n_bins.cast("long").alias("n_bins"),
    )


def _equal_width_layout(n_bins: Column) -> Column:
    margin = when(col("lo") == col("hi"), 0.5).otherwise(0.0)
    start = col("lo") - margin
    end = col("hi") + margin
    return _layout(start, when(end > start, end - start).otherwise(1.0), n_bins, n_bins)


def _compute_fd_layout(
    counts: DataFrame, by: Sequence[str], whole_widths: bool
) -> DataFrame:
    """Return each group's count ``n``, minimum, maximum and Freedman-Diaconis bin layout ``fd``."""
    summary = summarize_counts(counts, {"q1": 0.25, "q3": 0.75}, by, plotting_rank)
    exact_width = 2 * (col("q3") - col("q1")) / cbrt("n")
    width = col("width")
    start = truncate("lo") - (col("lo") % 1 < 0).cast("double")
    return (
        summary.withColumnsRenamed({"min": "lo", "max": "hi"})
        .withColumn(
            "width",
            optimizer_barrier(truncate(exact_width) if whole_widths else exact_width),
        )
        .withColumn("width", when(width > 0, width).otherwise(1.0))
        .withColumn(
            "fd", _layout(start, width, lit(1), floor((col("hi") - start) / width) + 1)
        )
    )


def _bin_index(
    value: Column, start: Column, span: Column, bins_per_span: Column, n_bins: Column
) -> Column:
    return least(floor(bins_per_span * (value - start) / span), n_bins - 1)


def _count_bins(
    counts: DataFrame, figures: DataFrame, by: Sequence[str], **layouts: Column
) -> DataFrame:
    """Sum ``n_values`` per bin for all layouts in one pass. Each is an expression over the group stats in ``figures``."""
    named_layouts = [
        layout.withField("resolution", lit(name)) for name, layout in layouts.items()
    ]
    layouts_df = broadcast_if_small(
        figures.select(*by, "n", inline(array(*named_layouts)))
    )
    start, span, bins_per_span, n_bins = map(
        col, ("start", "span", "bins_per_span", "n_bins")
    )
    assigned_bin = _bin_index(col("value"), start, span, bins_per_span, n_bins)
    binned_counts = skew_join(counts, layouts_df, by).select(
        *layouts_df.columns, assigned_bin.alias("bin"), "n_values"
    )

    # An outlier can require millions of bins, so generate them in chunks and repartition to spread the work across tasks.
    chunk_start = col("_stretch")
    chunks = layouts_df.withColumn(
        "_stretch", explode(sequence(lit(0), n_bins - 1, lit(_BINS_PER_ROW)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(counts.sparkSession))
    bin_indices = explode(
        sequence(chunk_start, least(chunk_start + _BINS_PER_ROW, n_bins) - 1)
    )
    bins = binned_counts.union(chunks.select(*layouts_df.columns, bin_indices, lit(0)))
    totals = bins.groupBy(*layouts_df.columns, "bin").agg(
        F.sum("n_values").alias("n_values")
    )
    return totals.select(
        *by,
        "resolution",
        "bin",
        (start + col("bin") * span / bins_per_span).alias("lower_edge"),
        (span / bins_per_span).alias("width"),
        "n_values",
        (col("n_values") / col("n")).alias("share"),
    )


def _with_distribution(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    group_window = Window.partitionBy(*by)
    cumulative = F.sum("n_values").over(group_window.orderBy("bin")) / F.sum(
        "n_values"
    ).over(group_window)
    return histogram.withColumns(
        {"density": col("share") / col("width"), "cumulative_share": cumulative}
    )
