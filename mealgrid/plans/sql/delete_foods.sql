-- Food deletions: not found, forbidden, still referenced by the log, or conflict.
WITH r AS (SELECT DISTINCT request_seq, food_id, actor_id, actor_role FROM food_requests WHERE op = 'delete'),
c AS (SELECT r.request_seq, r.food_id,
             CASE WHEN f.food_id IS NULL THEN 'not_found'
                  WHEN NOT (coalesce(r.actor_role = 'admin', false) OR coalesce(f.created_by_user_id = r.actor_id, false)) THEN 'forbidden'
                  WHEN r.food_id IN (SELECT food_id FROM consumption WHERE food_id IS NOT NULL) THEN 'referenced'
             END AS pre
      FROM r LEFT JOIN food_items f ON f.food_id = r.food_id),
w AS (SELECT food_id, min(request_seq) AS winner FROM c WHERE pre IS NULL GROUP BY food_id),
x AS (SELECT c.request_seq, c.food_id, CASE WHEN pre IS NOT NULL THEN pre WHEN c.request_seq <> w.winner THEN 'conflict' END AS reason
      FROM c LEFT JOIN w ON w.food_id = c.food_id)
SELECT request_seq, food_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM x
