-- Target user of each create request under the row-level rule.
SELECT DISTINCT request_seq,
       CASE WHEN actor_role = 'admin' THEN user_id ELSE actor_id END AS target_user_id,
       CASE WHEN actor_role = 'admin' THEN user_id IS NOT NULL ELSE true END AS scope_ok
FROM entry_requests WHERE op = 'create'
