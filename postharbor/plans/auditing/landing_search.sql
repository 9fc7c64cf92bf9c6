SELECT watched.screen_name, file_name, line_no, id AS post_id, line
FROM parsed_lines
JOIN (SELECT DISTINCT screen_name FROM watched_accounts WHERE screen_name <> '') watched
    ON contains(line, watched.screen_name)
