SELECT id, lang, excluded, text, count(*) OVER (PARTITION BY lang, excluded) AS stratum_size
FROM (SELECT * REPLACE (coalesce(lang, 'und') AS lang) FROM last_texts)
QUALIFY row_number() OVER (PARTITION BY lang, excluded ORDER BY sha256(id::VARCHAR)) <= 25
