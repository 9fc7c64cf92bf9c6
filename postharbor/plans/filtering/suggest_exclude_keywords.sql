WITH texts AS (
    SELECT * FROM valid_posts WHERE retweet_of_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), counted AS (
    SELECT word, count(*) FILTER (excluded) AS in_excluded, count(*) FILTER (NOT excluded) AS in_kept
    FROM (SELECT excluded, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\pN]+'))) AS word FROM texts)
    WHERE NOT regexp_matches(word, 'music|band|tour|number|genre|radio|audio|song')
    GROUP BY word
    HAVING in_excluded >= 5
)
SELECT word, row_number() OVER (ORDER BY (in_excluded + 1) / (in_kept + 1) DESC, word)::INT AS rank, in_excluded,
       in_kept,
       ((in_excluded + 1) / (SELECT count(*) + 2 FROM texts WHERE excluded))
           / ((in_kept + 1) / (SELECT count(*) + 2 FROM texts WHERE NOT excluded)) AS lift
FROM counted
QUALIFY rank <= 50
