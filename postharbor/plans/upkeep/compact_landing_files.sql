SELECT period, row_number() OVER (PARTITION BY period ORDER BY file_name, line_no) AS position, line
FROM (
    SELECT *, try_strptime(regexp_extract(file_name, '^posts_(\d{4}-\d\d-\d\d-\d{4})\.log$', 1), '%Y-%m-%d-%H%M')
               AS minute,
           coalesce(strftime(time_bucket(INTERVAL 10 MINUTE, minute), '%Y-%m-%d-%H%M'), 'other') AS period
    FROM numbered_lines
)
