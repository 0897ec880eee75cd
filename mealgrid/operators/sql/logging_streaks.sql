-- Runs of consecutive logged days up to 2024-06-30: a day without the day before it begins one.
WITH days AS (SELECT DISTINCT user_id, date FROM consumption WHERE date <= DATE '2024-06-30'),
begins AS (SELECT user_id, date FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days p WHERE p.user_id = d.user_id AND p.date = d.date - 1)),
runs AS (SELECT d.user_id, max(b.date) AS begun, d.date FROM days d JOIN begins b
         ON b.user_id = d.user_id AND b.date <= d.date GROUP BY d.user_id, d.date),
lengths AS (SELECT user_id, begun, count(*) AS n, max(date) AS last FROM runs GROUP BY user_id, begun)
SELECT user_id, coalesce(max(CASE WHEN last = DATE '2024-06-30' THEN n END), 0) AS current_streak, max(n) AS longest_streak
FROM lengths GROUP BY user_id
