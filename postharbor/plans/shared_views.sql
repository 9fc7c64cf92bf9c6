-- Views that the DuckDB statements of the queries build on.
WITH terms AS (
    SELECT ['audio', 'band', 'genre', 'music', 'number', 'radio', 'song', 'tour'] AS keywords
), judged_posts AS (
    SELECT *, regexp_matches(lower(text), 'music|band|tour|number|genre|radio|audio|song') AS excluded,
           regexp_matches(lower(text), 'tavrin quolby|tavrinquolby|tavrinqquolby') AS tracked
    FROM posts
), valid_posts AS (
    SELECT * FROM judged_posts WHERE id IS NOT NULL AND text IS NOT NULL
), kept_posts AS (
    SELECT * FROM valid_posts WHERE NOT excluded
), last_deliveries AS (
    SELECT * FROM posts WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), last_texts AS (
    SELECT * FROM valid_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), numbered_lines AS (
    SELECT DISTINCT file_name, line_no, line FROM landed_lines
), trimmed_messages AS (
    SELECT seq, session_id, received_at, regexp_replace(payload, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM feed_messages
), json_objects AS (
    SELECT line, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS obj
    FROM (SELECT line FROM landed_lines UNION SELECT line FROM trimmed_messages UNION SELECT doc FROM stored_docs)
), json_fields AS (
    SELECT line, obj, obj ->> '$.text' AS text,
           CASE WHEN json_type(obj, '$.id') LIKE '%BIGINT' THEN TRY_CAST(obj ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(obj, '$.user.id') LIKE '%BIGINT' THEN TRY_CAST(obj ->> '$.user.id' AS BIGINT) END
               AS user_id,
           CASE WHEN json_type(obj, '$.user.screen_name') = 'VARCHAR' THEN obj ->> '$.user.screen_name' END
               AS screen_name,
           CASE WHEN json_type(obj, '$.lang') = 'VARCHAR' THEN obj ->> '$.lang' END AS lang
    FROM json_objects
), parsed AS (
    SELECT *, id IS NOT NULL AND text IS NOT NULL AS is_post,
           regexp_matches(lower(text), 'music|band|tour|number|genre|radio|audio|song') AS excluded,
           regexp_matches(lower(text), 'tavrin quolby|tavrinquolby|tavrinqquolby') AS tracked,
           CASE WHEN NOT regexp_matches(line, '[^\x00-\x20]') THEN 'blank'
                WHEN obj IS NULL THEN 'malformed'
                WHEN json_type(obj, '$.id') <> 'NULL' AND id IS NULL THEN 'bad_id'
                WHEN id IS NULL OR text IS NULL THEN 'incomplete'
                ELSE 'post' END AS status
    FROM json_fields
), parsed_lines AS (
    SELECT * FROM numbered_lines JOIN parsed USING (line)
), kept_lines AS (
    SELECT *, id::VARCHAR AS doc_id FROM parsed_lines WHERE is_post AND NOT excluded
), winning_lines AS (
    SELECT * FROM kept_lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
), parsed_messages AS (
    SELECT * REPLACE (coalesce(is_post AND NOT regexp_matches(line, '[\r\n]'), false) AS is_post),
           strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d-%H%M') AS minute
    FROM trimmed_messages LEFT JOIN parsed USING (line)
), landed_messages AS (
    SELECT * FROM parsed_messages WHERE is_post AND tracked
), parsed_docs AS (
    SELECT * FROM stored_docs JOIN parsed ON doc = line
), settled_ledger AS (
    SELECT * FROM counter_ledger
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY flushed_at DESC, session_id DESC, n DESC) = 1
), all_counts AS (
    SELECT session_id, n FROM settled_ledger UNION ALL SELECT session_id, 1 FROM valid_posts
), rule_terms AS (
    SELECT DISTINCT topic, action, lower(term) AS term FROM filter_rules WHERE term <> ''
)
