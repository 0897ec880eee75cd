-- Share of each sign-up month's users who logged in each month since, up to 2024-06-30.
WITH u AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM users
           WHERE CAST(created_at AS DATE) <= DATE '2024-06-30'),
grid AS (SELECT cohort, count(*) AS cohort_users,
                unnest(range(date_diff('month', cohort, DATE '2024-06-01') + 1)) AS months_since FROM u GROUP BY cohort),
active AS (SELECT u.cohort, date_diff('month', u.cohort, date_trunc('month', c.date)) AS months_since,
                  count(DISTINCT u.user_id) AS n
           FROM u JOIN consumption c USING (user_id) WHERE c.date <= DATE '2024-06-30' GROUP BY ALL)
SELECT cohort, months_since, cohort_users, coalesce(n, 0) AS active_users, coalesce(n, 0) / cohort_users AS active_share
FROM grid LEFT JOIN active USING (cohort, months_since)
