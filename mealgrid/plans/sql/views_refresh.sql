-- Row counts of the six rebuilt views.
WITH e AS (SELECT DISTINCT * FROM consumption)
SELECT 'daily_summary' AS view_name, count(*) AS row_count
  FROM (SELECT DISTINCT e.user_id, e.date FROM e JOIN users u ON u.user_id = e.user_id)
UNION ALL SELECT 'food_popularity', count(*) FROM food_items
UNION ALL SELECT 'user_progress', count(*) FROM users
UNION ALL SELECT 'daily_health_score', count(*) FROM (SELECT DISTINCT user_id, date FROM e)
UNION ALL SELECT 'overall_health_score', count(*) FROM (SELECT DISTINCT user_id FROM e)
UNION ALL SELECT 'food_distribution', count(*)
  FROM (SELECT DISTINCT e.user_id, e.food_id FROM e JOIN users u ON u.user_id = e.user_id JOIN food_items f ON f.food_id = e.food_id)
