-- Sign-ups: stripped names, blank or long ones invalid, taken by stored users or an earlier accepted sign-up.
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM profile_requests WHERE op = 'signup' ORDER BY request_seq),
n AS (SELECT request_seq, submitted_at, regexp_replace(username, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS name FROM r),
c AS (SELECT n.*, CASE WHEN name IS NULL OR length(name) = 0 OR length(name) > 100 THEN 'invalid'
                       WHEN name IN (SELECT username FROM users WHERE username IS NOT NULL) THEN 'taken' END AS pre
      FROM n),
w AS (SELECT name, min(request_seq) AS winner FROM c WHERE pre IS NULL GROUP BY name),
x AS (SELECT c.*, CASE WHEN pre IS NOT NULL THEN pre WHEN c.request_seq <> w.winner THEN 'taken' END AS reason
      FROM c LEFT JOIN w ON w.name = c.name),
k AS (SELECT request_seq, (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY request_seq) AS user_id FROM x WHERE reason IS NULL)
SELECT x.request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, k.user_id,
       CASE WHEN reason IS NULL THEN name END AS username,
       CASE WHEN reason IS NULL THEN 'user' END AS role,
       CAST(NULL AS DECIMAL(10,2)) AS height_value, CASE WHEN reason IS NULL THEN 'cm' END AS height_unit,
       CAST(NULL AS DECIMAL(10,2)) AS weight_value, CASE WHEN reason IS NULL THEN 'kg' END AS weight_unit,
       CASE WHEN reason IS NULL THEN 'maintain' END AS dietary_goal,
       CASE WHEN reason IS NULL THEN 2000 END AS target_calories,
       CASE WHEN reason IS NULL THEN submitted_at END AS created_at
FROM x LEFT JOIN k ON k.request_seq = x.request_seq
