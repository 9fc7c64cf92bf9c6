WITH copies AS (
    SELECT file_name, line_no, id AS retweet_id, TRY_CAST(obj ->> '$.retweeted_status.id' AS BIGINT) AS original_id,
           obj ->> '$.retweeted_status.text' AS original_text
    FROM parsed_lines
    WHERE is_post AND json_type(obj, '$.retweeted_status.id') LIKE '%BIGINT'
)
SELECT original_id AS id, last(original_text ORDER BY file_name, line_no) AS text,
       count(DISTINCT retweet_id) AS retweets,
       original_id::VARCHAR IN (SELECT doc_id FROM stored_docs) AS already_stored
FROM copies
WHERE original_id IS NOT NULL AND original_text IS NOT NULL
GROUP BY original_id
HAVING NOT regexp_matches(lower(text), 'music|band|tour|number|genre|radio|audio|song')
