WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT c.doc_id, other_id
    FROM common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_common >= 75 * (a.n_shingles + b.n_shingles - n_common)
), reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT r.doc_id, other_id FROM reached r JOIN links l ON l.doc_id = reached_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(reached_id) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
