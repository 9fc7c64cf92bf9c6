SELECT seq, line FROM trimmed_messages
