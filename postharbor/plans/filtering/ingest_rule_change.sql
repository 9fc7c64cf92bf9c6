SELECT id, seq, text, rules
FROM (
    SELECT *, CASE WHEN received_at < TIMESTAMPTZ '2024-03-10 00:00:00+00' THEN 'star' ELSE 'star_strict' END AS rules
    FROM valid_posts
)
WHERE NOT EXISTS (SELECT 1 FROM rule_terms WHERE topic = rules AND action = 'exclude' AND contains(lower(text), term))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
