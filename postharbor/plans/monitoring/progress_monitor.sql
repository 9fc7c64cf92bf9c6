WITH spans AS (
    SELECT session_id, started_at, max(received_at) AS last_received
    FROM collector_sessions JOIN valid_posts USING (session_id)
    GROUP BY ALL
), ticks AS (
    SELECT session_id,
           unnest(generate_series(
               started_at, greatest(started_at, last_received + INTERVAL 30 SECOND), INTERVAL 30 SECOND
           )) AS tick_at
    FROM spans
)
SELECT ticks.session_id, tick_at, count(seq) AS total_received,
       count(DISTINCT id) FILTER (NOT excluded) AS unique_stored,
       count(seq) FILTER (valid_posts.session_id = ticks.session_id) AS session_received
FROM ticks LEFT JOIN valid_posts ON received_at < tick_at
GROUP BY ticks.session_id, tick_at
