-- Per month, editor role and audited field: changes and distinct users.
WITH c AS (SELECT DISTINCT change_id, user_id, changed_by_role, changed_at, changed_fields FROM user_profile_changes),
k AS (SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, changed_by_role, user_id, unnest(map_keys(changed_fields)) AS field FROM c)
SELECT month, changed_by_role, field, count(*) AS changes, count(DISTINCT user_id) AS users
FROM k GROUP BY month, changed_by_role, field
