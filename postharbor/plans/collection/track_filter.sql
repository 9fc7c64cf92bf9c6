SELECT seq, id, text FROM judged_posts WHERE tracked
