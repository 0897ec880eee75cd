-- Key and unique-column values stored in more than one row.
SELECT 'users' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS occurrences FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, 'username' AS column_name, CAST(username AS VARCHAR) AS value, count(*) AS occurrences FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1
UNION ALL
SELECT 'food_items' AS table_name, 'food_id' AS column_name, CAST(food_id AS VARCHAR) AS value, count(*) AS occurrences FROM food_items WHERE food_id IS NOT NULL GROUP BY food_id HAVING count(*) > 1
UNION ALL
SELECT 'food_items' AS table_name, 'food_name' AS column_name, CAST(food_name AS VARCHAR) AS value, count(*) AS occurrences FROM food_items WHERE food_name IS NOT NULL GROUP BY food_name HAVING count(*) > 1
UNION ALL
SELECT 'consumption' AS table_name, 'entry_id' AS column_name, CAST(entry_id AS VARCHAR) AS value, count(*) AS occurrences FROM consumption WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) > 1
UNION ALL
SELECT 'user_profile_changes' AS table_name, 'change_id' AS column_name, CAST(change_id AS VARCHAR) AS value, count(*) AS occurrences FROM user_profile_changes WHERE change_id IS NOT NULL GROUP BY change_id HAVING count(*) > 1
