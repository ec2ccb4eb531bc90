"""DuckDB SQL for the vector reports."""

WIDE_CORRELATION_MATRIX = """
WITH entries AS MATERIALIZED (
    SELECT serial, unnest(embedding)::DOUBLE AS x, (generate_subscripts(embedding, 1) - 1)::INT AS position
    FROM (SELECT row_number() OVER () AS serial, embedding FROM embeddings)
)
SELECT a.position AS position_a, b.position AS position_b, count(*) FILTER (has_both) AS n,
    CASE WHEN count(DISTINCT a.x) FILTER (has_both) > 1 AND count(DISTINCT b.x) FILTER (has_both) > 1
        THEN corr(a.x, b.x) FILTER (has_both)
    END AS r
FROM entries a JOIN entries b USING (serial), LATERAL (SELECT isfinite(a.x) AND isfinite(b.x) AS has_both)
GROUP BY a.position, b.position
"""
