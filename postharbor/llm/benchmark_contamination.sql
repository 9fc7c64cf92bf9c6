WITH texts AS MATERIALIZED (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, NULL AS item, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), windows AS MATERIALIZED (
    SELECT DISTINCT item, least(len(words), 13) AS length, unnest(
        [array_to_string(words[at_word:at_word + 12], ' ') FOR at_word IN range(1, greatest(len(words) - 11, 2))]
    ) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, length, unnest(range(1, len(words) - length + 2)) AS first_word, unnest(
        [array_to_string(words[at_word:at_word + length - 1], ' ') FOR at_word IN range(1, len(words) - length + 2)]
    ) AS phrase
    FROM texts JOIN (SELECT DISTINCT length FROM windows) ON length <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item, unnest(range(first_word, first_word + length)) AS word
        FROM phrases JOIN windows USING (length, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
