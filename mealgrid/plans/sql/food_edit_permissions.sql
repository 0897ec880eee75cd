-- Whether each update or delete request's food exists and the actor may edit it.
WITH r AS (SELECT DISTINCT request_seq, food_id, actor_id, actor_role FROM food_requests WHERE op IN ('update', 'delete'))
SELECT r.request_seq, r.food_id, r.actor_id, f.food_id IS NOT NULL AS found,
       coalesce(r.actor_role = 'admin', false) OR (f.food_id IS NOT NULL AND coalesce(f.created_by_user_id = r.actor_id, false)) AS allowed
FROM r LEFT JOIN food_items f ON f.food_id = r.food_id
