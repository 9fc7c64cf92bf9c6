WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[at_word:at_word + 1], ' ') FOR at_word IN range(1, greatest(len(words), 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND 100 * a.n >= 80 * b.n AND 100 * b.n >= 80 * a.n
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
