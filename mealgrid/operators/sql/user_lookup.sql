-- Users named by id or exact username in profile requests.
SELECT * FROM users
WHERE user_id IN (SELECT user_id FROM profile_requests WHERE user_id IS NOT NULL)
   OR username IN (SELECT username FROM profile_requests WHERE username IS NOT NULL)
