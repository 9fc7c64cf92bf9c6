SELECT id, text, obj ->> '$.lang' AS lang FROM parsed_lines WHERE is_post
