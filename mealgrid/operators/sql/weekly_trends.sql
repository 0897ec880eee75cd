-- Daily summary rolled up to Monday weeks.
WITH e AS (SELECT DISTINCT * FROM consumption),
d AS (SELECT e.user_id, e.date, sum(e.calories) AS c, sum(e.protein) AS p,
             sum(e.health_score) AS ss, count(e.health_score) AS sn
      FROM e JOIN users u ON u.user_id = e.user_id GROUP BY e.user_id, e.date),
s AS (SELECT user_id, date, c, p, CASE WHEN (sn) = 0 THEN NULL WHEN (ss) >= 0 THEN (2*(ss) + (sn)) // (2*(sn)) ELSE -((2*(-(ss)) + (sn)) // (2*(sn))) END AS score FROM d)
SELECT user_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS days_logged,
       CAST(CAST(CASE WHEN (count(*)) = 0 THEN NULL WHEN (CAST(sum(c) * 100 AS HUGEINT)) >= 0 THEN (2*(CAST(sum(c) * 100 AS HUGEINT)) + (count(*))) // (2*(count(*))) ELSE -((2*(-(CAST(sum(c) * 100 AS HUGEINT))) + (count(*))) // (2*(count(*)))) END AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) AS avg_calories,
       CAST(CAST(CASE WHEN (count(*)) = 0 THEN NULL WHEN (CAST(sum(p) * 100 AS HUGEINT)) >= 0 THEN (2*(CAST(sum(p) * 100 AS HUGEINT)) + (count(*))) // (2*(count(*))) ELSE -((2*(-(CAST(sum(p) * 100 AS HUGEINT))) + (count(*))) // (2*(count(*)))) END AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) AS avg_protein,
       CAST(CASE WHEN (count(score)) = 0 THEN NULL WHEN (sum(score)) >= 0 THEN (2*(sum(score)) + (count(score))) // (2*(count(score))) ELSE -((2*(-(sum(score))) + (count(score))) // (2*(count(score)))) END AS DECIMAL(20,0)) AS avg_score
FROM s GROUP BY user_id, CAST(date_trunc('week', date) AS DATE)
