-- Every catalog food with its distinct-entry count and rounded mean score.
WITH e AS (SELECT DISTINCT * FROM consumption),
g AS (SELECT food_id, count(*) AS n, sum(health_score) AS ss, count(health_score) AS sn
      FROM e GROUP BY food_id)
SELECT f.food_id, f.food_name, coalesce(g.n, 0) AS times_consumed,
       CAST(CASE WHEN (g.sn) = 0 THEN NULL WHEN (g.ss) >= 0 THEN (2*(g.ss) + (g.sn)) // (2*(g.sn)) ELSE -((2*(-(g.ss)) + (g.sn)) // (2*(g.sn))) END AS DECIMAL(20,0)) AS avg_health_score,
       f.calories, f.protein
FROM food_items f LEFT JOIN g ON g.food_id = f.food_id
