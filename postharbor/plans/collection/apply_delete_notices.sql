WITH candidates AS (
    SELECT id, arg_max(text, seq) AS text FROM landed_messages WHERE NOT excluded GROUP BY id
), notices AS (
    SELECT DISTINCT TRY_CAST(obj ->> '$.delete.status.id' AS BIGINT) AS id, true AS withdrawn
    FROM parsed_messages
    WHERE json_type(obj, '$.delete.status.id') LIKE '%BIGINT'
)
SELECT id, CASE WHEN withdrawn IS NULL THEN 'stored' WHEN text IS NULL THEN 'notice_only' ELSE 'deleted' END AS state,
       CASE WHEN withdrawn IS NULL THEN text END AS text
FROM candidates FULL JOIN notices USING (id)
WHERE id IS NOT NULL
