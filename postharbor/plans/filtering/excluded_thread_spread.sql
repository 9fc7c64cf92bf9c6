WITH RECURSIVE links AS (
    SELECT id, unnest([in_reply_to_id, retweet_of_id]) AS target FROM last_texts WHERE NOT excluded
), reached(id, hops, source_id) USING KEY (id) AS (
    SELECT id, 0, id FROM last_texts WHERE excluded
    UNION ALL
    SELECT links.id, min(hops) + 1, min(source_id)
    FROM reached JOIN links ON target = reached.id
    WHERE links.id NOT IN (SELECT id FROM recurring.reached)
    GROUP BY links.id
)
SELECT id, hops::INT AS hops, source_id FROM reached WHERE hops > 0
