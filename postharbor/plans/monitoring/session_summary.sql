WITH runs AS (
    SELECT *, lag(stopped_at) OVER (ORDER BY started_at, session_id) AS previous_stop FROM collector_sessions
)
SELECT session_id, exit_reason, floor((epoch_us(started_at) - epoch_us(previous_stop)) / 1000)::BIGINT AS downtime_ms,
       count(id) AS received, count(DISTINCT id) AS distinct_ids,
       count(id) FILTER (seq IN (SELECT min(seq) FROM valid_posts GROUP BY id)) AS first_seen,
       distinct_ids - first_seen AS seen_before
FROM runs LEFT JOIN valid_posts USING (session_id)
GROUP BY session_id, exit_reason, downtime_ms
