-- Delete requests: not found, forbidden, or conflict with an earlier accepted delete of the entry.
WITH r AS (SELECT DISTINCT request_seq, entry_id, actor_id, actor_role FROM entry_requests WHERE op = 'delete'),
e AS (SELECT DISTINCT entry_id, user_id FROM consumption),
c AS (SELECT r.*, CASE WHEN e.entry_id IS NULL THEN 'not_found'
                       WHEN coalesce(r.actor_role = 'admin', false) OR coalesce(r.actor_id = e.user_id, false) THEN NULL
                       ELSE 'forbidden' END AS pre
      FROM r LEFT JOIN e ON e.entry_id = r.entry_id),
w AS (SELECT entry_id, min(request_seq) AS winner FROM c WHERE pre IS NULL GROUP BY entry_id),
f AS (SELECT c.request_seq, c.entry_id,
             CASE WHEN pre IS NOT NULL THEN pre WHEN c.request_seq <> w.winner THEN 'conflict' END AS reason
      FROM c LEFT JOIN w ON w.entry_id = c.entry_id)
SELECT request_seq, entry_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM f
