WITH words AS (
    SELECT id, keywords, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\pN]+'))) AS word
    FROM last_texts, terms
    WHERE NOT list_has_any(regexp_extract_all(lower(text), '[\pL\pN]+'), keywords)
)
SELECT word, count(*) AS posts, min(id) AS example_id, inside AS keywords
FROM (SELECT *, [keyword FOR keyword IN keywords IF contains(word, keyword)] AS inside FROM words)
WHERE len(inside) > 0
GROUP BY word, inside
