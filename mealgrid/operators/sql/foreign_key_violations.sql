-- Non-null references without a parent row.
SELECT 'consumption' AS table_name, 'user_id' AS column_name, entry_id AS row_key, user_id AS missing_value FROM consumption WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION
SELECT 'consumption' AS table_name, 'food_id' AS column_name, entry_id AS row_key, food_id AS missing_value FROM consumption WHERE food_id IS NOT NULL AND food_id NOT IN (SELECT food_id FROM food_items WHERE food_id IS NOT NULL)
UNION
SELECT 'food_items' AS table_name, 'created_by_user_id' AS column_name, food_id AS row_key, created_by_user_id AS missing_value FROM food_items WHERE created_by_user_id IS NOT NULL AND created_by_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION
SELECT 'user_profile_changes' AS table_name, 'user_id' AS column_name, change_id AS row_key, user_id AS missing_value FROM user_profile_changes WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION
SELECT 'user_profile_changes' AS table_name, 'changed_by_user_id' AS column_name, change_id AS row_key, changed_by_user_id AS missing_value FROM user_profile_changes WHERE changed_by_user_id IS NOT NULL AND changed_by_user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
