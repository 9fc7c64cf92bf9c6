SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS position, line
FROM (SELECT seq, line, 'posts_' || max(minute) OVER (ORDER BY seq) || '.log' AS file_name FROM landed_messages)
