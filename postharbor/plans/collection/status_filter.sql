SELECT seq, id, text FROM parsed_messages WHERE is_post
