SELECT session_id, count(*) FILTER (is_post) AS delivered, count(*) FILTER (notice >= 0) AS notices,
       coalesce(max(notice) FILTER (notice >= 0), 0) AS withheld,
       delivered / nullif(delivered::DOUBLE + withheld, 0) AS coverage
FROM (
    SELECT *, CASE WHEN json_type(obj, '$.limit.track') LIKE '%BIGINT'
               THEN TRY_CAST(obj ->> '$.limit.track' AS BIGINT) END AS notice
    FROM parsed_messages
)
GROUP BY session_id
