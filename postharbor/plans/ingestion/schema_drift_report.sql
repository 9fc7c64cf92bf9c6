SELECT field, kind, count(*) AS lines, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file,
       count(*) FILTER (kind <> 'null') OVER (PARTITION BY field) > 1 AS mixed
FROM (
    SELECT file_name, member.key AS field,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS kind
    FROM parsed_lines, json_each(obj) member
)
GROUP BY field, kind
