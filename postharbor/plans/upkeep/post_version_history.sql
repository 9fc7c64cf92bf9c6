WITH marked AS (
    SELECT *, text IS DISTINCT FROM lag(text) OVER (PARTITION BY id ORDER BY seq) AS opens FROM kept_posts
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY seq))::INT AS version FROM marked
)
SELECT id, version, text, count(*) AS deliveries, arg_min(received_at, seq) AS valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM numbered
GROUP BY id, version, text
