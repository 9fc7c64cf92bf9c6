SELECT minute, count(*) AS lines, sum(strlen(line) + 1)::BIGINT AS bytes FROM landed_messages GROUP BY minute
