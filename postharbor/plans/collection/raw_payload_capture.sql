SELECT seq, id, line FROM parsed_messages WHERE is_post
