WITH labels AS (
    SELECT post_id AS id, avg(about_music::INT) > 0.5 AS music
    FROM (SELECT DISTINCT * FROM post_labels)
    GROUP BY post_id
    HAVING avg(about_music::INT) <> 0.5
)
SELECT coalesce(lang, 'und') AS lang,
       count(*) FILTER (music AND excluded) AS true_pos, count(*) FILTER (NOT music AND excluded) AS false_pos,
       count(*) FILTER (music AND NOT excluded) AS false_neg, count(*) FILTER (NOT music AND NOT excluded) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM last_texts JOIN labels USING (id)
GROUP BY 1
