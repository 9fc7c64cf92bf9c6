SELECT user_id, last(screen_name ORDER BY written_at, doc_id) AS screen_name,
       last(CASE WHEN json_type(obj, '$.user.followers_count') LIKE '%BIGINT'
                 THEN TRY_CAST(obj ->> '$.user.followers_count' AS BIGINT) END ORDER BY written_at, doc_id)
                     AS followers_count,
       last(CASE WHEN json_type(obj, '$.user.verified') = 'BOOLEAN'
                 THEN (obj ->> '$.user.verified') = 'true' END ORDER BY written_at, doc_id) AS verified,
       count(*) AS documents,
       list_unique([lower(tag) FOR tag IN flatten(list(obj ->> '$.entities.hashtags[*].text'))])::BIGINT AS hashtags
FROM parsed_docs
WHERE is_post AND user_id IS NOT NULL
GROUP BY user_id
