WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id,
               unnest([array_to_string(words[n:n + 4], ' ')
                       FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM texts
        WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
intersections AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT pair.doc_id, other_id
    FROM intersections pair
    JOIN sizes own ON own.doc_id = pair.doc_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 75 * (own.n_shingles + other.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
