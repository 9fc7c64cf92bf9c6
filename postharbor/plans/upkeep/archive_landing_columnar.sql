SELECT file_name, line_no, minute::DATE AS day, hour(minute)::INT AS hour, id, text, user_id,
       CASE WHEN json_type(obj, '$.filter_level') = 'VARCHAR' THEN obj ->> '$.filter_level' END AS filter_level,
       CASE WHEN json_type(obj, '$.edit_info.edits') LIKE '%BIGINT'
           THEN TRY_CAST(obj ->> '$.edit_info.edits' AS BIGINT) END AS edits,
       CASE WHEN json_type(obj, '$.entities.hashtags') = 'ARRAY'
            THEN [json_extract_string(entry, '$.text') FOR entry IN json_extract(obj, '$.entities.hashtags[*]')] END
                AS hashtags
FROM (
    SELECT *, try_strptime(regexp_extract(file_name, '^posts_(\d{4}-\d\d-\d\d-\d{4})\.log$', 1), '%Y-%m-%d-%H%M')
               AS minute
    FROM parsed_lines
    WHERE is_post
)
