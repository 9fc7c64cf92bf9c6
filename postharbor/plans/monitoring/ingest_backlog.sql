WITH files AS (
    SELECT file_name, closed_at, committed_at, count(line_no) AS lines
    FROM landing_files LEFT JOIN numbered_lines USING (file_name)
    GROUP BY ALL
)
SELECT file.file_name, file.lines,
       floor((epoch_us(file.committed_at) - epoch_us(file.closed_at)) / 1000)::BIGINT AS wait_ms,
       count(waiting.file_name) AS backlog_files, coalesce(sum(waiting.lines), 0)::BIGINT AS backlog_lines
FROM files file
LEFT JOIN files waiting
    ON waiting.closed_at <= file.closed_at AND coalesce(waiting.committed_at, 'infinity') > file.closed_at
GROUP BY 1, 2, 3
