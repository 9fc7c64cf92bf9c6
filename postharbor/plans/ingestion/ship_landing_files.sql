WITH contents AS (
    SELECT file_name, closed_at, coalesce(string_agg(line || chr(10), '' ORDER BY line_no), '') AS content
    FROM landing_files LEFT JOIN numbered_lines USING (file_name) GROUP BY ALL
), winners AS (
    SELECT file_name FROM kept_lines SEMI JOIN landing_files USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT file_name, CASE WHEN closed_at < '2024-03-10 00:00:00' THEN 1 ELSE 2 END AS run,
       strlen(content) - strlen(replace(content, chr(10), '')) AS lines, strlen(content) AS bytes,
       sha256(content) AS sha256, coalesce(won, 0) AS stored
FROM contents LEFT JOIN (SELECT file_name, count(*) AS won FROM winners GROUP BY ALL) USING (file_name)
