SELECT minute, line FROM landed_messages
