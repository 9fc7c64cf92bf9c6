SELECT member.key AS field, count(*) AS filled
FROM parsed_lines, json_each(obj) member
WHERE member.type <> 'NULL'
GROUP BY field
