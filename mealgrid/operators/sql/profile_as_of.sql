-- Latest 'to' text per audited field at or before 2024-01-01, per user with any change by then.
WITH c AS (SELECT DISTINCT change_id, user_id, changed_at, changed_fields
           FROM user_profile_changes WHERE changed_at <= TIMESTAMP '2024-01-01 00:00:00'),
k AS (SELECT c.user_id, c.changed_at, c.change_id, e.key AS field, e.value.to AS to_text
      FROM c, unnest(map_entries(c.changed_fields)) AS t(e)),
l AS (SELECT user_id, field, arg_max(to_text, (changed_at, change_id)) AS v FROM k GROUP BY user_id, field),
u AS (SELECT DISTINCT user_id FROM c)
SELECT u.user_id,
       max(CASE WHEN field = 'height_value' THEN v END) AS height_value,
       max(CASE WHEN field = 'height_unit' THEN v END) AS height_unit,
       max(CASE WHEN field = 'weight_value' THEN v END) AS weight_value,
       max(CASE WHEN field = 'weight_unit' THEN v END) AS weight_unit,
       max(CASE WHEN field = 'dietary_goal' THEN v END) AS dietary_goal,
       max(CASE WHEN field = 'target_calories' THEN v END) AS target_calories
FROM u LEFT JOIN l ON l.user_id = u.user_id GROUP BY u.user_id
