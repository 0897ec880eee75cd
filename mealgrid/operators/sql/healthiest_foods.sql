-- Top 10 eaten foods by mean score (nulls first), then food id.
WITH e AS (SELECT DISTINCT * FROM consumption),
g AS (SELECT food_id, count(*) AS n, sum(health_score) AS ss, count(health_score) AS sn
      FROM e GROUP BY food_id),
p AS (SELECT f.food_id, f.food_name, g.n AS times_consumed,
             CAST(CASE WHEN (g.sn) = 0 THEN NULL WHEN (g.ss) >= 0 THEN (2*(g.ss) + (g.sn)) // (2*(g.sn)) ELSE -((2*(-(g.ss)) + (g.sn)) // (2*(g.sn))) END AS DECIMAL(20,0)) AS avg_health_score
      FROM food_items f JOIN g ON g.food_id = f.food_id),
r AS (SELECT *, row_number() OVER (ORDER BY avg_health_score DESC NULLS FIRST, food_id) AS rk FROM p)
SELECT CAST(rk AS INTEGER) AS rank, food_id, food_name, avg_health_score, times_consumed
FROM r WHERE rk <= 10
