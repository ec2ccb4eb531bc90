"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, row_number() OVER () AS serial, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.serial, q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY serial ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

COMPONENTS_AND_LINK_COUNTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' '))
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

DOCUMENT_COMPONENTS = (
    f"SELECT doc_id, n_shingles, component_id FROM ({COMPONENTS_AND_LINK_COUNTS})"
)

DOCUMENTS_WITHOUT_RECURRING_PHRASES = r"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS serial, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT serial, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS content
    FROM placed
), judged AS (
    SELECT serial, place, word, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
), kept AS (
    SELECT serial, place, word
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), remains AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN remains USING (serial)
"""

FILTER_INTERACTIONS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), flagged AS (
    SELECT part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(min(doc_id) OVER (PARTITION BY body) < doc_id, 'E', '')
        ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM worded
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, range::INT AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), applied AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM flagged, steps
), audit AS (
    SELECT part, filter_order, step,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (NOT gone AND fails) AS removed,
        count(*) FILTER (gone AND fails) AS redundant,
        count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
        count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
        count(*) FILTER (NOT gone AND fails AND toxic) AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM audit
"""
