SELECT doc_id, replace(line, chr(10), chr(13)) AS doc FROM winning_lines WHERE file_name >= 'posts_2024-03-10'
