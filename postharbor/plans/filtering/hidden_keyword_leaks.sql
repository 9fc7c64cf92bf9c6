WITH stored AS (
    SELECT * FROM kept_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), searched AS (
    SELECT stored.id, stored.seq,
           [word FOR word IN keywords IF contains(lower(stored.full_text), word)] AS own,
           [word FOR word IN keywords IF contains(lower(coalesce(original.full_text, original.text)), word)]
               AS retweeted
    FROM terms, stored LEFT JOIN last_deliveries original ON original.id = stored.retweet_of_id
)
SELECT id, seq, CASE WHEN len(own) > 0 THEN 'full_text' ELSE 'original' END AS found_in,
       CASE WHEN len(own) > 0 THEN own ELSE retweeted END AS keywords
FROM searched
WHERE len(own) + len(retweeted) > 0
