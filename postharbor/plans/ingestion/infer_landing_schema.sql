WITH RECURSIVE nodes(path, value) AS (
    SELECT '', obj FROM parsed_lines WHERE obj IS NOT NULL
    UNION
    SELECT nodes.path || CASE WHEN json_type(nodes.value) = 'ARRAY' THEN '[]' ELSE '.' || member.key END, member.value
    FROM nodes, json_each(CASE WHEN nodes.value::VARCHAR = '[]' THEN '[null]'::JSON ELSE nodes.value END) member
    WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')
), kinds AS (
    SELECT path, value::VARCHAR = '{}' AS is_empty,
           CASE WHEN regexp_full_match(value::VARCHAR, '-?[0-9]+')
                THEN CASE WHEN TRY_CAST(value::VARCHAR AS BIGINT) IS NULL THEN 'decimal' ELSE 'bigint' END
                ELSE CASE json_type(value) WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array'
                                           WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
                                           WHEN 'VARCHAR' THEN 'string' END END AS kind
    FROM nodes
    WHERE path <> ''
), typed AS (
    SELECT path, bool_and(is_empty) FILTER (kind IS NOT NULL) AS always_empty,
           CASE WHEN count(DISTINCT kind) = 1 THEN max(kind)
                WHEN bool_and(kind IN ('bigint', 'decimal', 'double')) THEN max(kind)
                ELSE 'string' END AS data_type
    FROM kinds
    GROUP BY path
)
SELECT path[2:] AS path, data_type
FROM typed
WHERE always_empty IS NOT TRUE AND NOT EXISTS (
    SELECT 1 FROM typed above
    WHERE above.data_type = 'string'
        AND (starts_with(typed.path, above.path || '.') OR starts_with(typed.path, above.path || '['))
)
