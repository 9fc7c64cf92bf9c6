SELECT doc_id, count(term) > 0 AS removed, coalesce(list(term ORDER BY term) FILTER (term IS NOT NULL), []) AS matched
FROM parsed_docs
LEFT JOIN (SELECT term FROM rule_terms WHERE topic = 'star_strict' AND action = 'exclude')
    ON contains(lower(text), term)
GROUP BY doc_id
