-- Every user with lifetime counts and per-entry means.
WITH e AS (SELECT DISTINCT * FROM consumption),
g AS (SELECT user_id, count(DISTINCT date) AS days, count(*) AS n,
             CAST(sum(calories) * 100 AS HUGEINT) AS c100, CAST(sum(protein) * 100 AS HUGEINT) AS p100,
             sum(health_score) AS ss, count(health_score) AS sn, max(date) AS last_date
      FROM e GROUP BY user_id)
SELECT u.user_id, u.username, u.dietary_goal, u.target_calories,
       coalesce(g.days, 0) AS days_tracked, coalesce(g.n, 0) AS total_entries,
       CAST(CAST(CASE WHEN (g.n) = 0 THEN NULL WHEN (g.c100) >= 0 THEN (2*(g.c100) + (g.n)) // (2*(g.n)) ELSE -((2*(-(g.c100)) + (g.n)) // (2*(g.n))) END AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) AS avg_daily_calories,
       CAST(CAST(CASE WHEN (g.n) = 0 THEN NULL WHEN (g.p100) >= 0 THEN (2*(g.p100) + (g.n)) // (2*(g.n)) ELSE -((2*(-(g.p100)) + (g.n)) // (2*(g.n))) END AS DECIMAL(20,2)) * 0.01 AS DECIMAL(20,2)) AS avg_daily_protein,
       CAST(CASE WHEN (g.sn) = 0 THEN NULL WHEN (g.ss) >= 0 THEN (2*(g.ss) + (g.sn)) // (2*(g.sn)) ELSE -((2*(-(g.ss)) + (g.sn)) // (2*(g.sn))) END AS DECIMAL(20,0)) AS avg_health_score,
       g.last_date AS last_entry_date
FROM users u LEFT JOIN g ON g.user_id = u.user_id
