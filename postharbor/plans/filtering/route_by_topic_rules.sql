SELECT topic, id, seq, text
FROM (SELECT id, seq, text, lower(text) AS lowered FROM valid_posts) JOIN rule_terms ON contains(lowered, term)
GROUP BY topic, id, seq, text
HAVING bool_or(action = 'track') AND NOT bool_or(action = 'exclude')
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY seq DESC) = 1
