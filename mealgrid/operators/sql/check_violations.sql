-- Every stored row breaking a not-null, check or length rule (report date 2024-06-30).
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_user_id' AS rule FROM consumption WHERE user_id IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_food_id' AS rule FROM consumption WHERE food_id IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_date' AS rule FROM consumption WHERE date IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_calories' AS rule FROM consumption WHERE calories IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_protein' AS rule FROM consumption WHERE protein IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_carbs' AS rule FROM consumption WHERE carbs IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_fat' AS rule FROM consumption WHERE fat IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_fiber' AS rule FROM consumption WHERE fiber IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'not_null_sugars' AS rule FROM consumption WHERE sugars IS NULL
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'date_future' AS rule FROM consumption WHERE date > DATE '2024-06-30'
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'portion_not_positive' AS rule FROM consumption WHERE portion_size <= 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'calories_negative' AS rule FROM consumption WHERE calories < 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'protein_negative' AS rule FROM consumption WHERE protein < 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'carbs_negative' AS rule FROM consumption WHERE carbs < 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'fat_negative' AS rule FROM consumption WHERE fat < 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'fiber_negative' AS rule FROM consumption WHERE fiber < 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'sugars_negative' AS rule FROM consumption WHERE sugars < 0
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'no_energy' AS rule FROM consumption WHERE NOT (calories > 0 OR protein > 0 OR carbs > 0 OR fat > 0)
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'health_score_range' AS rule FROM consumption WHERE health_score NOT BETWEEN 0 AND 100
UNION
SELECT 'consumption' AS table_name, entry_id AS row_key, 'meal_type_invalid' AS rule FROM consumption WHERE meal_type NOT IN ('Breakfast', 'Lunch', 'Dinner', 'Snack')
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'username_blank' AS rule FROM users WHERE length(trim(username, ' ')) = 0
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'username_too_long' AS rule FROM users WHERE length(username) > 100
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'role_invalid' AS rule FROM users WHERE role NOT IN ('admin', 'user')
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'height_unit_invalid' AS rule FROM users WHERE height_unit NOT IN ('cm', 'in')
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'weight_unit_invalid' AS rule FROM users WHERE weight_unit NOT IN ('kg', 'lb')
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'dietary_goal_invalid' AS rule FROM users WHERE dietary_goal NOT IN ('maintain', 'weight_loss', 'weight_gain', 'eat_healthy')
UNION
SELECT 'users' AS table_name, user_id AS row_key, 'target_calories_range' AS rule FROM users WHERE target_calories NOT BETWEEN 1200 AND 4000
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'food_name_blank' AS rule FROM food_items WHERE length(trim(food_name, ' ')) = 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'food_name_too_long' AS rule FROM food_items WHERE length(food_name) > 200
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'calories_negative' AS rule FROM food_items WHERE calories < 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'protein_negative' AS rule FROM food_items WHERE protein < 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'carbs_negative' AS rule FROM food_items WHERE carbs < 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'fat_negative' AS rule FROM food_items WHERE fat < 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'fiber_negative' AS rule FROM food_items WHERE fiber < 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'sugars_negative' AS rule FROM food_items WHERE sugars < 0
UNION
SELECT 'food_items' AS table_name, food_id AS row_key, 'macros_negative' AS rule FROM food_items WHERE protein + carbs + fat < 0
UNION
SELECT 'user_profile_changes' AS table_name, change_id AS row_key, 'not_null_changed_fields' AS rule FROM user_profile_changes WHERE changed_fields IS NULL
