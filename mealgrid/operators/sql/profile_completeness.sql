-- Complete when height and weight are both present and non-zero.
SELECT user_id, coalesce(height_value <> 0 AND weight_value <> 0, false) AS profile_complete FROM users
