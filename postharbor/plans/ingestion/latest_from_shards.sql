SELECT id, seq, received_at, user_id, text FROM last_deliveries
