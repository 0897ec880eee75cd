-- Per user: logged entries, entries logged over a day late, and the largest delay.
WITH e AS (SELECT DISTINCT * FROM consumption WHERE created_at IS NOT NULL),
l AS (SELECT user_id, CAST(created_at AS DATE) - date AS lateness FROM e)
SELECT user_id, count(*) AS entries, count(*) FILTER (WHERE lateness > 1) AS late_entries,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM l GROUP BY user_id
