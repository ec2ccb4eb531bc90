"""DuckDB SQL for the exact sleep study reports, run against views named after the input tables."""

from __future__ import annotations

from tallymill.plans.fuel.sql import SUMMARY_FIGURES
from tallymill.plans.sleep.models import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def _build_unpivot_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT person_id, '{name}' AS column_name, {name} AS value FROM {table} WHERE {name} IS NOT NULL"
        for name in columns
    )


_IS_LABELLED = "coalesce(sleep_disorder IN ('Sleep Apnea', 'Insomnia'), false)"
_OWN_LEVELS = ", ".join(f"'{name}_' || {name}" for name in CATEGORICAL_COLUMNS)
_PRESSURE = "'^([0-9]{1,3})/([0-9]{1,3})$'"
_PEARSON = "CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END"

_PEOPLE = f"""
    WITH people AS (
        SELECT * REPLACE (nullif(sleep_disorder, 'None') AS sleep_disorder), {_IS_LABELLED} AS is_training,
               TRY_CAST(regexp_extract(blood_pressure, {_PRESSURE}, 1) AS INTEGER) AS systolic,
               TRY_CAST(regexp_extract(blood_pressure, {_PRESSURE}, 2) AS INTEGER) AS diastolic
        FROM sleep_records),
    numbers AS (SELECT * FROM ({_build_unpivot_sql("people", NUMERIC_COLUMNS)}) WHERE isfinite(value)),
    texts AS ({_build_unpivot_sql("people", (*CATEGORICAL_COLUMNS, "sleep_disorder"))}),
    levels AS (
        SELECT *, (rank() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code
        FROM (SELECT DISTINCT column_name, value FROM texts))"""

SLEEP_NUMERIC_SUMMARY = f"""{_PEOPLE}
    SELECT column_name, {SUMMARY_FIGURES}
    FROM unnest({list(NUMERIC_COLUMNS)}) names(column_name) LEFT JOIN (SELECT *, value AS x FROM numbers) USING (column_name)
    GROUP BY column_name"""

CATEGORY_FREQUENCY = f"""{_PEOPLE}
    SELECT column_name, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM texts GROUP BY column_name, value"""

CATEGORY_SHARE = """
    SELECT count(*) AS n_rows, count(*) FILTER (bmi_category IN ('Normal', 'Normal Weight')) AS n_matching,
           n_matching / nullif(n_rows, 0) AS share
    FROM sleep_records"""

CORRELATION_MATRIX = f"""{_PEOPLE},
    figures AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n, {_PEARSON} AS r
        FROM numbers a JOIN numbers b USING (person_id) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(n, 0) AS n, r,
           CASE WHEN abs(r) < 0.16 THEN 'very weak' WHEN abs(r) < 0.29 THEN 'weak' WHEN abs(r) < 0.49 THEN 'low'
                WHEN abs(r) < 0.69 THEN 'moderate' WHEN abs(r) < 0.89 THEN 'strong'
                WHEN r IS NOT NULL THEN 'very strong' END AS strength
    FROM (SELECT column_a, unnest({list(NUMERIC_COLUMNS)}) AS column_b FROM unnest({list(NUMERIC_COLUMNS)}) names(column_a))
    LEFT JOIN figures USING (column_a, column_b)"""

ENCODED_CORRELATION_MATRIX = f"""{_PEOPLE},
    indicators AS (
        SELECT list(column_name || '_' || value) AS names
        FROM levels WHERE code > 0 AND column_name <> 'sleep_disorder'),
    variables AS (
        SELECT * FROM numbers
        UNION ALL
        SELECT person_id, name, coalesce(name IN ({_OWN_LEVELS}), false)::INT
        FROM (SELECT *, unnest((SELECT names FROM indicators)) AS name FROM people)
        UNION ALL
        SELECT person_id, 'sleep_disorder', dense_rank() OVER (ORDER BY sleep_disorder NULLS LAST) - 1 FROM people),
    figures AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, {_PEARSON} AS r
        FROM variables a JOIN variables b USING (person_id) GROUP BY ALL),
    matrix_rows AS (
        SELECT list_concat(names, {[*NUMERIC_COLUMNS, "sleep_disorder"]}) AS every_name, unnest(every_name) AS column_a
        FROM indicators)
    SELECT column_a, column_b, r
    FROM (SELECT column_a, unnest(every_name) AS column_b FROM matrix_rows)
    LEFT JOIN figures USING (column_a, column_b)"""

PAIR_GRID = f"""{_PEOPLE},
    binned AS (
        SELECT person_id, column_name, min(value) OVER whole AS lo, max(value) OVER whole AS hi,
               CASE WHEN lo = hi THEN 5 ELSE least(floor(10 * (value - lo) / (hi - lo)), 9)::INTEGER END AS bin
        FROM numbers WINDOW whole AS (PARTITION BY column_name))
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
    FROM binned a JOIN binned b USING (person_id) WHERE a.column_name <= b.column_name GROUP BY ALL"""

PIVOT_MEAN = """
    SELECT occupation, bmi_category,
           avg(hours) FILTER (gender = 'Male' AND sleep_disorder = 'Sleep Apnea') AS male_apnea,
           avg(hours) FILTER (gender = 'Male' AND sleep_disorder = 'Insomnia') AS male_insomnia,
           avg(hours) FILTER (gender = 'Female' AND sleep_disorder = 'Sleep Apnea') AS female_apnea,
           avg(hours) FILTER (gender = 'Female' AND sleep_disorder = 'Insomnia') AS female_insomnia
    FROM (SELECT *, CASE WHEN isfinite(sleep_duration) THEN sleep_duration END AS hours FROM sleep_records)
    GROUP BY ALL"""

ORDINAL_ENCODE = f"""{_PEOPLE}
    SELECT person_id, CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 END AS gender_code,
           CASE sleep_disorder WHEN 'Sleep Apnea' THEN 0 WHEN 'Insomnia' THEN 1 END AS disorder_code,
           (SELECT code FROM levels WHERE column_name = 'occupation' AND value = occupation) AS occupation_code,
           (SELECT code FROM levels WHERE column_name = 'bmi_category' AND value = bmi_category) AS bmi_code,
           occupation AS occupation_decoded, bmi_category AS bmi_decoded
    FROM people"""

ONE_HOT_ENCODE = f"""{_PEOPLE},
    vocabulary AS (
        SELECT coalesce(list(column_name || '_' || value
                             ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name), value), []) AS entries
        FROM (SELECT DISTINCT column_name, value FROM texts JOIN people USING (person_id)
              WHERE is_training AND column_name <> 'sleep_disorder'))
    SELECT person_id, [list_contains(own, entry)::INTEGER FOR entry IN entries] AS indicators,
           [entry FOR entry IN entries IF list_contains(own, entry)] AS hot_names
    FROM (SELECT person_id, [{_OWN_LEVELS}] AS own,
                 (SELECT entries FROM vocabulary) AS entries
          FROM people)"""

MINMAX_SCALE = f"""{_PEOPLE},
    ranges AS (
        SELECT column_name, min(value) AS lo, if(max(value) = lo, 1, max(value) - lo) AS span
        FROM numbers JOIN people USING (person_id) WHERE is_training GROUP BY column_name)
    SELECT person_id, is_training,
           {", ".join(f"max((value - lo) / span) FILTER (column_name = '{name}') AS {name}" for name in NUMERIC_COLUMNS)}
    FROM people LEFT JOIN numbers USING (person_id) LEFT JOIN ranges USING (column_name)
    GROUP BY person_id, is_training"""
