-- One day's per-user totals; missing scores count as zero in the mean.
WITH e AS (SELECT DISTINCT * FROM consumption WHERE date = DATE '2024-06-30')
SELECT user_id, count(*) AS entries,
       CAST(sum(calories) AS DECIMAL(20,2)) AS total_calories, CAST(sum(protein) AS DECIMAL(20,2)) AS total_protein,
       CAST(sum(carbs) AS DECIMAL(20,2)) AS total_carbs, CAST(sum(fat) AS DECIMAL(20,2)) AS total_fat,
       CAST(sum(fiber) AS DECIMAL(20,2)) AS total_fiber,
       CAST(sum(coalesce(health_score, 0)) AS DOUBLE) / count(*) AS avg_health_score
FROM e GROUP BY user_id
