WITH counts AS (
    SELECT date_trunc('minute', received_at) AS minute, count(*) AS received FROM valid_posts GROUP BY 1
), minutes AS (
    SELECT minute, coalesce(received, 0) AS received
    FROM (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM counts)
    LEFT JOIN counts USING (minute)
), compared AS (
    SELECT *, (sum(received) OVER (ORDER BY minute ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING))::BIGINT AS previous_15
    FROM minutes
    QUALIFY row_number() OVER (ORDER BY minute) > 15
)
SELECT *, CASE WHEN received = 0 AND previous_15 > 0 THEN 'silent' WHEN received * 5 > previous_15 THEN 'spike'
               WHEN received * 45 < previous_15 THEN 'drop' END AS alert
FROM compared
WHERE alert IS NOT NULL
