-- Top 20 known foods per user by times eaten, then food id.
WITH e AS (SELECT DISTINCT * FROM consumption),
g AS (SELECT e.user_id, e.food_id, f.food_name, count(*) AS n, sum(e.calories) AS c,
             sum(e.health_score) AS ss, count(e.health_score) AS sn
      FROM e JOIN food_items f ON f.food_id = e.food_id GROUP BY e.user_id, e.food_id, f.food_name),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, food_id) AS rk FROM g)
SELECT user_id, CAST(rk AS INTEGER) AS rank, food_id, food_name, n AS times_consumed,
       CAST(CASE WHEN (sn) = 0 THEN NULL WHEN (ss) >= 0 THEN (2*(ss) + (sn)) // (2*(sn)) ELSE -((2*(-(ss)) + (sn)) // (2*(sn))) END AS DECIMAL(20,0)) AS avg_health_score,
       CAST(c AS DECIMAL(20,2)) AS total_calories_consumed
FROM r WHERE rk <= 20
