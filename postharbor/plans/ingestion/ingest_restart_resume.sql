WITH lines AS (
    SELECT CASE WHEN file_name < 'posts_2024-03-10' THEN 1 ELSE 2 END AS run,
           CASE WHEN is_post AND NOT excluded THEN id END AS kept_id
    FROM parsed_lines
)
SELECT run,
       (SELECT count(*) FROM lines WHERE lines.run = runs.run) AS lines_read,
       (SELECT count(kept_id) FROM lines WHERE lines.run = runs.run) AS posts_kept,
       (SELECT count(DISTINCT kept_id) FROM lines WHERE lines.run = runs.run) AS ids_written,
       (SELECT count(DISTINCT kept_id) FROM lines WHERE lines.run <= runs.run) AS store_size
FROM (VALUES (1), (2), (3)) runs(run)
