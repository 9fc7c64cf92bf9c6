WITH RECURSIVE edges AS (
    SELECT user_id AS source, retweet_of_user_id AS target, count(*) AS weight,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
    FROM last_deliveries
    WHERE user_id <> retweet_of_user_id
    GROUP BY 1, 2
), nodes AS (
    SELECT node, node NOT IN (SELECT source FROM edges) AS dangling, count(*) OVER () AS total
    FROM (SELECT source AS node FROM edges UNION SELECT target FROM edges)
), ranks(iteration, node, dangling, total, score) AS (
    SELECT 0, node, dangling, total, 1 / total FROM nodes
    UNION ALL
    SELECT iteration + 1, node, dangling, total,
           0.15 / total + 0.85 * (coalesce(passed, 0) + sum(CASE WHEN dangling THEN score ELSE 0 END) OVER () / total)
    FROM ranks
    LEFT JOIN (
        SELECT target AS node, sum(score * share) AS passed FROM ranks JOIN edges ON source = node GROUP BY target
    ) USING (node)
    WHERE iteration < 20
)
SELECT node AS user_id, (SELECT coalesce(sum(weight), 0) FROM edges WHERE target = node)::BIGINT AS retweets_received,
       score
FROM ranks
WHERE iteration = 20
