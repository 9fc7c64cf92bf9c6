SELECT doc_id, text, screen_name, replace(line, chr(10), chr(13)) AS doc FROM winning_lines
