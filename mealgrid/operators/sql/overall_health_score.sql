-- Per logging user: entry-weighted mean score, entries and distinct days.
WITH e AS (SELECT DISTINCT * FROM consumption)
SELECT user_id,
       CAST(CAST(CASE WHEN (count(health_score)) = 0 THEN NULL WHEN (100*sum(health_score)) >= 0 THEN (2*(100*sum(health_score)) + (count(health_score))) // (2*(count(health_score))) ELSE -((2*(-(100*sum(health_score))) + (count(health_score))) // (2*(count(health_score)))) END AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) AS overall_health_score,
       count(*) AS entries_count, count(DISTINCT date) AS days_tracked
FROM e GROUP BY user_id
