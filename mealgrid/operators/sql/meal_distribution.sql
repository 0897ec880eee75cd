-- Per user and stored meal type since 2024-06-30 minus 30 days.
WITH e AS (SELECT DISTINCT * FROM consumption WHERE date >= DATE '2024-05-31' AND meal_type IS NOT NULL)
SELECT user_id, meal_type, count(*) AS count, CAST(sum(calories) AS DECIMAL(20,2)) AS total_calories,
       CAST(CASE WHEN (count(health_score)) = 0 THEN NULL WHEN (sum(health_score)) >= 0 THEN (2*(sum(health_score)) + (count(health_score))) // (2*(count(health_score))) ELSE -((2*(-(sum(health_score))) + (count(health_score))) // (2*(count(health_score)))) END AS DECIMAL(20,0)) AS avg_health_score
FROM e GROUP BY user_id, meal_type
