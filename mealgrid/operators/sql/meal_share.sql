-- Whole-percent share of each meal type in a user's look-back entries, half up.
WITH e AS (SELECT DISTINCT * FROM consumption WHERE date >= DATE '2024-05-31' AND meal_type IS NOT NULL),
m AS (SELECT user_id, meal_type, count(*) AS n FROM e GROUP BY user_id, meal_type),
t AS (SELECT user_id, sum(n) AS total FROM m GROUP BY user_id)
SELECT m.user_id, m.meal_type, m.n AS count,
       CAST((200 * m.n + t.total) // (2 * t.total) AS INTEGER) AS share_pct
FROM m JOIN t ON t.user_id = m.user_id
