-- Daily summary rows since 2024-06-30 minus 30 days, with the gap to the current target.
WITH e AS (SELECT DISTINCT * FROM consumption WHERE date >= DATE '2024-05-31'),
d AS (
  SELECT user_id, date, count(*) AS n,
         sum(calories) AS c, sum(protein) AS p, sum(carbs) AS cb,
         sum(fat) AS f, sum(fiber) AS fi, sum(sugars) AS s,
         sum(health_score) AS ss, count(health_score) AS sn
  FROM e GROUP BY user_id, date)
SELECT d.user_id, d.date, d.n AS meals_count,
       CAST(d.c AS DECIMAL(20,2)) AS total_calories, CAST(d.p AS DECIMAL(20,2)) AS total_protein,
       CAST(d.cb AS DECIMAL(20,2)) AS total_carbs, CAST(d.f AS DECIMAL(20,2)) AS total_fat,
       CAST(d.fi AS DECIMAL(20,2)) AS total_fiber, CAST(d.s AS DECIMAL(20,2)) AS total_sugars,
       CAST(CASE WHEN (d.sn) = 0 THEN NULL WHEN (d.ss) >= 0 THEN (2*(d.ss) + (d.sn)) // (2*(d.sn)) ELSE -((2*(-(d.ss)) + (d.sn)) // (2*(d.sn))) END AS DECIMAL(20,0)) AS avg_health_score,
       u.target_calories,
       CAST(d.c - u.target_calories AS DECIMAL(21,2)) AS calorie_difference
FROM d JOIN users u ON u.user_id = d.user_id
