WITH lines AS (
    SELECT file_name, ((dense_rank() OVER (ORDER BY file_name) - 1) // 60)::INT AS batch,
           CASE WHEN is_post AND NOT excluded THEN id END AS kept_id
    FROM parsed_lines
), dated AS (
    SELECT *, min(batch) OVER (PARTITION BY kept_id) AS first_batch FROM lines
)
SELECT batch, min(file_name) AS first_file, max(file_name) AS last_file, count(*) AS lines_read,
       count(DISTINCT kept_id) FILTER (batch = first_batch) AS inserted,
       count(DISTINCT kept_id) FILTER (batch > first_batch) AS replaced,
       sum(inserted) OVER (ORDER BY batch)::BIGINT AS store_size
FROM dated
GROUP BY batch
