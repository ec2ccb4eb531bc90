"""DuckDB reference queries for the exact fuel-study reports, over views named after the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from tallymill.plans.fuel.ingest import FIELDS, MEASURES


def _unpivot_sql(table: str, columns: Iterable[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name}::DOUBLE AS x FROM {table} WHERE isfinite({name}::DOUBLE)"
        for name in columns
    )


def _plotting_quantile_sql(p: str) -> str:
    """Build the SQL expression for plotting-position quantile ``p`` of the sorted list ``xs`` of length ``n``."""
    rank = f"greatest(1, least(n, n * {p}::DOUBLE + (0.4 + 0.2 * {p}::DOUBLE)))"
    lower = f"xs[floor({rank})::BIGINT]"
    upper = f"xs[ceil({rank})::BIGINT]"
    return f"({lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


_MEASURE_VALUES = _unpivot_sql("vehicles", MEASURES)
_MPG_BY_ORIGIN = """
    SELECT 'all' AS group_name, mpg FROM vehicles WHERE isfinite(mpg)
    UNION ALL SELECT origin::VARCHAR, mpg FROM vehicles WHERE isfinite(mpg) AND origin IS NOT NULL"""


def _profile_sql(table: str, columns: str) -> list[str]:
    column_specs = (column.split() for column in columns.split(","))
    return [
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
                   count(*) AS n_rows, count({name}) FILTER ({f"NOT isnan({name})" if dtype == "double" else "true"})
                   AS n_present
            FROM {table}"""
        for position, (name, dtype) in enumerate(column_specs, 1)
    ]


COLUMN_PROFILE = " UNION ALL ".join(
    _profile_sql(
        "vehicles",
        """vehicle_id bigint, mpg double, cylinders int, displacement double, horsepower double, weight double,
        acceleration double, model_year int, origin int, car_name string""",
    )
    + _profile_sql(
        "sleep_records",
        """person_id bigint, gender string, age int, occupation string, sleep_duration double, quality_of_sleep int,
        physical_activity_level int, stress_level int, bmi_category string, blood_pressure string, heart_rate int,
        daily_steps int, sleep_disorder string""",
    )
)

VEHICLE_GAP_POSITIONS = f"""
    SELECT line_id, column_name
    FROM (SELECT line_id, unnest(fields) AS field, unnest({list(FIELDS)}) AS column_name
          FROM (SELECT line_id, regexp_extract_all(raw_line, '"[^"]*"|[^[:space:]]+') AS fields FROM vehicle_lines)
          WHERE len(fields) = 9)
    WHERE field = '?'"""

SUMMARY_FIGURES = """
    count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max"""

DESCRIBE_NUMERIC = f"""
    SELECT column_name, {SUMMARY_FIGURES}
    FROM unnest({list(MEASURES)}) names(column_name) LEFT JOIN ({_MEASURE_VALUES}) USING (column_name)
    GROUP BY column_name"""

PLOTTING_QUANTILES = f"""
    SELECT column_name, per_mille, n, {_plotting_quantile_sql("(per_mille / 1000)")} AS quantile
    FROM (
        SELECT column_name, count(x) AS n, list(x ORDER BY x) AS xs, unnest([25, 250, 500, 750, 975]) AS per_mille
        FROM unnest(['mpg', 'weight', 'listeners', 'scrobbles']) names(column_name)
        LEFT JOIN ({_unpivot_sql("vehicles", ["mpg", "weight"])}
                   UNION ALL {_unpivot_sql("artist_catalog", ["listeners", "scrobbles"])}) USING (column_name)
        GROUP BY column_name)"""

_HISTOGRAMS = f"""
    WITH stacked AS ({_MEASURE_VALUES}),
    sorted AS (
        SELECT column_name, count(*) AS n, min(x) AS lo, max(x) AS hi, list(x ORDER BY x) AS xs
        FROM stacked GROUP BY ALL),
    figures AS (
        SELECT column_name, n, lo, hi, if(lo = hi, 0.5, 0) AS margin,
               greatest(1, trunc(2 * ({_plotting_quantile_sql("0.75")} - {_plotting_quantile_sql("0.25")}) / cbrt(n))) AS fd,
               floor((hi - floor(lo)) / fd)::BIGINT + 2 AS n_edges
        FROM sorted),
    layouts AS (
        SELECT column_name, n, 'fd' AS resolution, floor(lo) AS start, fd AS span, 1 AS k, n_edges - 1 AS n_bins
        FROM figures
        UNION ALL
        SELECT column_name, n, unnest(['fewer', 'more', 'eleven']), lo - margin, (hi + margin) - (lo - margin),
               unnest([n_edges // 2, 2 * n_edges, 11]), unnest([n_edges // 2, 2 * n_edges, 11])
        FROM figures),
    counts AS (
        SELECT column_name, resolution, least(floor(k * (x - start) / span)::BIGINT, n_bins - 1) AS bin,
               count(*) AS found
        FROM stacked JOIN layouts USING (column_name) GROUP BY ALL),
    bins AS (
        SELECT column_name, resolution, bin, start + bin * span / k AS lower_edge, span / k AS width,
               coalesce(found, 0) AS n_values, n_values / n AS share
        FROM (SELECT *, unnest(range(n_bins)) AS bin FROM layouts)
        LEFT JOIN counts USING (column_name, resolution, bin))"""

FD_HISTOGRAM = (
    f"{_HISTOGRAMS} SELECT * EXCLUDE (resolution) FROM bins WHERE resolution = 'fd'"
)
MULTI_RESOLUTION_HISTOGRAM = (
    f"{_HISTOGRAMS} SELECT * EXCLUDE (width) FROM bins WHERE resolution <> 'eleven'"
)
EQUAL_WIDTH_HISTOGRAM = f"""{_HISTOGRAMS}
    SELECT column_name, bin::INTEGER AS bin, lower_edge, n_values, share, share / width AS density,
           sum(share) OVER (PARTITION BY column_name ORDER BY bin) AS cumulative_share
    FROM bins WHERE resolution = 'eleven'"""

BOX_SUMMARY = f"""
    WITH stacked AS ({_MEASURE_VALUES}),
    boxes AS (
        SELECT column_name, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM stacked GROUP BY column_name)
    SELECT column_name, n, q1, median, q3,
           least(q1, min(x) FILTER (x >= low_fence)) AS lower_whisker,
           greatest(q3, max(x) FILTER (x <= high_fence)) AS upper_whisker,
           count(*) FILTER (x < low_fence) AS n_low_outliers, count(*) FILTER (x > high_fence) AS n_high_outliers
    FROM stacked JOIN boxes USING (column_name) GROUP BY column_name, n, q1, median, q3"""


def _correlations_sql(a: str, b: str) -> str:
    def average_rank_sql(name: str) -> str:
        return f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2"

    return f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, nullif(corr({a}, {b}), 'nan') AS pearson,
           nullif(corr(rank_a, rank_b), 'nan') AS spearman
    FROM (SELECT *, {average_rank_sql(a)} AS rank_a, {average_rank_sql(b)} AS rank_b
          FROM vehicles WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE))"""


RANK_AND_LINEAR_CORRELATIONS = " UNION ALL ".join(
    [
        _correlations_sql("mpg", name)
        for name in ("cylinders", "displacement", "horsepower", "weight", "model_year")
    ]
    + [_correlations_sql("horsepower", "displacement")]
)

GROUPED_SCATTER_SUMMARY = """
    SELECT cylinders, count(*) AS n, avg(displacement) AS mean_displacement, min(displacement) AS min_displacement,
           max(displacement) AS max_displacement, avg(mpg) AS mean_mpg, min(mpg) AS min_mpg, max(mpg) AS max_mpg
    FROM vehicles WHERE cylinders IS NOT NULL AND isfinite(displacement) AND isfinite(mpg) GROUP BY cylinders"""

NULL_MODEL = f"""
    SELECT group_name, count(*) AS n, avg(mpg) AS mean, stddev_pop(mpg) AS std_pop, stddev_samp(mpg) AS std_sample,
           mean - 1.96 * std_pop AS normal_low, mean + 1.96 * std_pop AS normal_high,
           quantile_cont(mpg, 0.025) AS percentile_low, quantile_cont(mpg, 0.975) AS percentile_high
    FROM ({_MPG_BY_ORIGIN}) GROUP BY group_name"""

DESIGN_MATRIX = f"""
    SELECT vehicle_id, mpg, 1::DOUBLE AS intercept, * EXCLUDE (vehicle_id, mpg),
           model_year * model_year AS model_year_sq, horsepower * horsepower AS horsepower_sq,
           CASE WHEN horsepower >= 0 THEN sqrt(horsepower) END AS horsepower_sqrt,
           horsepower * weight AS horsepower_x_weight, horsepower * model_year AS horsepower_x_model_year,
           model_year * origin AS model_year_x_origin
    FROM (SELECT vehicle_id, COLUMNS({list(MEASURES)})::DOUBLE FROM vehicles)
    WHERE isfinite(COLUMNS({list(MEASURES)}))"""
