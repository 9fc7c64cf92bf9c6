WITH judged AS (
    SELECT file_name, line_no, id,
           CASE WHEN NOT is_post
                  OR json_type(obj, '$.user.id') <> 'NULL' AND user_id IS NULL
                  OR json_type(obj, '$.retweet_count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                  OR (obj ->> '$.retweet_count') IS NOT NULL AND TRY_CAST(obj ->> '$.retweet_count' AS BIGINT) IS NULL
                  OR (obj ->> '$.created_at') IS NOT NULL
                     AND try_strptime(obj ->> '$.created_at', '%a %b %d %H:%M:%S %z %Y') IS NULL
                THEN 'quarantined' WHEN excluded THEN 'excluded' ELSE 'accepted' END AS verdict
    FROM parsed_lines
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, verdict ORDER BY file_name DESC, line_no DESC) AS place FROM judged
)
SELECT file_name, count(*) AS lines, count(*) FILTER (verdict = 'quarantined') AS quarantined,
       count(*) FILTER (verdict = 'excluded') AS excluded, count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'accepted' AND place = 1) AS stored
FROM ranked
GROUP BY file_name
