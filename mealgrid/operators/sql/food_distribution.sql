-- Per known user and known food: times eaten, calories and rounded mean score.
WITH e AS (SELECT DISTINCT * FROM consumption),
g AS (SELECT user_id, food_id, count(*) AS n, sum(calories) AS c,
             sum(health_score) AS ss, count(health_score) AS sn
      FROM e GROUP BY user_id, food_id)
SELECT g.user_id, u.username, g.food_id, f.food_name, g.n AS count,
       CAST(g.c AS DECIMAL(20,2)) AS total_calories,
       CAST(CASE WHEN (g.sn) = 0 THEN NULL WHEN (g.ss) >= 0 THEN (2*(g.ss) + (g.sn)) // (2*(g.sn)) ELSE -((2*(-(g.ss)) + (g.sn)) // (2*(g.sn))) END AS DECIMAL(20,0)) AS avg_score
FROM g JOIN users u ON u.user_id = g.user_id JOIN food_items f ON f.food_id = g.food_id
