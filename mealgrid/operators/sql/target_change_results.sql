-- Daily calories within the periods that the last target change of a day begins.
WITH c AS (SELECT DISTINCT change_id, user_id, changed_at, changed_fields['target_calories']."to" AS target
           FROM user_profile_changes
           WHERE changed_at IS NOT NULL AND list_contains(map_keys(changed_fields), 'target_calories')),
s AS (SELECT user_id, CAST(changed_at AS DATE) AS start_date, target FROM c
      QUALIFY row_number() OVER (PARTITION BY user_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_id DESC) = 1),
p AS (SELECT user_id, start_date, lead(start_date) OVER (PARTITION BY user_id ORDER BY start_date) - 1 AS end_date,
             CASE WHEN regexp_full_match(target, '[0-9]+') THEN TRY_CAST(target AS INT) END AS target_calories FROM s),
d AS (SELECT user_id, date, sum(calories) AS calories FROM (SELECT DISTINCT entry_id, user_id, date, calories FROM consumption)
      GROUP BY ALL)
SELECT p.user_id, p.start_date, p.end_date, p.target_calories, count(d.date) AS days_logged,
       CAST(round(CAST(sum(d.calories) AS DOUBLE) / nullif(count(d.date), 0) + 1e-9, 2) AS DECIMAL(20, 2)) AS avg_daily_calories,
       CASE WHEN p.target_calories IS NOT NULL THEN count(*) FILTER (d.calories > p.target_calories) END AS days_over
FROM p LEFT JOIN d ON d.user_id = p.user_id AND d.date BETWEEN p.start_date AND coalesce(p.end_date, DATE '9999-12-31')
GROUP BY p.user_id, p.start_date, p.end_date, p.target_calories
