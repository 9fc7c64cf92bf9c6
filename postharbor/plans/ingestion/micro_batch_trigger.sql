SELECT (row_number() OVER (ORDER BY after_midnight) - 1)::INT AS batch, lines_read, posts_kept
FROM (
    SELECT file_name >= 'posts_2024-03-10' AS after_midnight, count(*) AS lines_read,
           count(*) FILTER (is_post AND NOT excluded) AS posts_kept
    FROM parsed_lines
    GROUP BY after_midnight
)
