WITH rejected AS (
    SELECT *, CASE WHEN json_type(obj, '$.id') <> 'NULL' THEN '$.id' ELSE '$.id_str' END AS place
    FROM parsed_lines WHERE NOT is_post
), renumbered AS (
    SELECT file_name, line_no, CASE place WHEN '$.id' THEN 'quoted_id' ELSE 'id_str' END AS repair,
           TRY_CAST(obj ->> place AS BIGINT) AS id, text
    FROM rejected
    WHERE text IS NOT NULL AND json_type(obj, place) = 'VARCHAR' AND regexp_full_match(obj ->> place, '[0-9]+')
      AND TRY_CAST(obj ->> place AS BIGINT) IS NOT NULL
), ends AS (
    SELECT file_name, line_no, CASE WHEN json_valid(line[start:]) THEN line[start:]::JSON END AS ending
    FROM (SELECT *, unnest(range(2, length(line))) AS start FROM rejected)
    ANTI JOIN renumbered USING (file_name, line_no)
    WHERE line[start] = '{'
), repaired AS (
    SELECT *, regexp_matches(lower(text), 'music|band|tour|number|genre|radio|audio|song') AS excluded
    FROM (
        SELECT * FROM renumbered UNION ALL
        SELECT file_name, line_no, 'glued', TRY_CAST(ending ->> '$.id' AS BIGINT), ending ->> '$.text' FROM ends
        WHERE json_type(ending, '$.id') LIKE '%BIGINT' AND (ending ->> '$.id_str') IS NOT NULL
    ) WHERE id IS NOT NULL AND text IS NOT NULL
), newest AS (
    SELECT file_name, line_no, true AS wins
    FROM (SELECT file_name, line_no, id FROM repaired WHERE NOT excluded
          UNION SELECT file_name, line_no, id FROM kept_lines)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT file_name, line_no, repair, id, text,
       CASE WHEN repair IS NULL THEN 'unrepaired' WHEN excluded THEN 'excluded' WHEN wins THEN 'stored'
            ELSE 'superseded' END AS outcome
FROM (SELECT file_name, line_no FROM rejected)
LEFT JOIN repaired USING (file_name, line_no) LEFT JOIN newest USING (file_name, line_no)
