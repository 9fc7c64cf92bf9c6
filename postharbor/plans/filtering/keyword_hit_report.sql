WITH hits AS (
    SELECT id, user_id, [word FOR word IN keywords IF contains(lower(text), word)] AS found,
           regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM last_texts, terms
)
SELECT keyword, count(id) AS hits, count(id) FILTER (len(found) = 1) AS sole_hits,
       count(id) FILTER (list_contains(words, keyword)) AS whole_word_hits, count(DISTINCT user_id) AS authors
FROM (SELECT unnest(keywords) AS keyword FROM terms) LEFT JOIN hits ON list_contains(found, keyword)
GROUP BY keyword
