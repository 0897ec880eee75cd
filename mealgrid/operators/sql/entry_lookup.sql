-- Status of each update or delete request's entry, with its details when visible.
WITH r AS (SELECT DISTINCT request_seq, entry_id, actor_id, actor_role FROM entry_requests WHERE op IN ('update', 'delete')),
k AS (SELECT DISTINCT e.entry_id, e.user_id, e.date, f.food_name FROM consumption e JOIN food_items f ON f.food_id = e.food_id),
s AS (SELECT r.request_seq, r.entry_id, k.user_id, k.date, k.food_name,
             CASE WHEN k.entry_id IS NULL THEN 'not_found'
                  WHEN r.actor_role = 'admin' OR r.actor_id = k.user_id THEN 'ok'
                  ELSE 'forbidden' END AS status
      FROM r LEFT JOIN k ON k.entry_id = r.entry_id)
SELECT request_seq, entry_id, status,
       CASE WHEN status = 'ok' THEN user_id END AS owner_id,
       CASE WHEN status = 'ok' THEN date END AS date,
       CASE WHEN status = 'ok' THEN food_name END AS food_name
FROM s
