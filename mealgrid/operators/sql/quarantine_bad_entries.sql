-- Per distinct entry: sorted broken rules, foreign keys included, and whether it is clean.
WITH r AS (SELECT entry_id, 'not_null_user_id' AS rule FROM consumption WHERE user_id IS NULL
UNION ALL
SELECT entry_id, 'not_null_food_id' AS rule FROM consumption WHERE food_id IS NULL
UNION ALL
SELECT entry_id, 'not_null_date' AS rule FROM consumption WHERE date IS NULL
UNION ALL
SELECT entry_id, 'not_null_calories' AS rule FROM consumption WHERE calories IS NULL
UNION ALL
SELECT entry_id, 'not_null_protein' AS rule FROM consumption WHERE protein IS NULL
UNION ALL
SELECT entry_id, 'not_null_carbs' AS rule FROM consumption WHERE carbs IS NULL
UNION ALL
SELECT entry_id, 'not_null_fat' AS rule FROM consumption WHERE fat IS NULL
UNION ALL
SELECT entry_id, 'not_null_fiber' AS rule FROM consumption WHERE fiber IS NULL
UNION ALL
SELECT entry_id, 'not_null_sugars' AS rule FROM consumption WHERE sugars IS NULL
UNION ALL
SELECT entry_id, 'date_future' AS rule FROM consumption WHERE date > DATE '2024-06-30'
UNION ALL
SELECT entry_id, 'portion_not_positive' AS rule FROM consumption WHERE portion_size <= 0
UNION ALL
SELECT entry_id, 'calories_negative' AS rule FROM consumption WHERE calories < 0
UNION ALL
SELECT entry_id, 'protein_negative' AS rule FROM consumption WHERE protein < 0
UNION ALL
SELECT entry_id, 'carbs_negative' AS rule FROM consumption WHERE carbs < 0
UNION ALL
SELECT entry_id, 'fat_negative' AS rule FROM consumption WHERE fat < 0
UNION ALL
SELECT entry_id, 'fiber_negative' AS rule FROM consumption WHERE fiber < 0
UNION ALL
SELECT entry_id, 'sugars_negative' AS rule FROM consumption WHERE sugars < 0
UNION ALL
SELECT entry_id, 'no_energy' AS rule FROM consumption WHERE NOT (calories > 0 OR protein > 0 OR carbs > 0 OR fat > 0)
UNION ALL
SELECT entry_id, 'health_score_range' AS rule FROM consumption WHERE health_score NOT BETWEEN 0 AND 100
UNION ALL
SELECT entry_id, 'meal_type_invalid' AS rule FROM consumption WHERE meal_type NOT IN ('Breakfast', 'Lunch', 'Dinner', 'Snack')
UNION ALL
SELECT entry_id, 'user_missing' AS rule FROM consumption WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT entry_id, 'food_missing' AS rule FROM consumption WHERE food_id IS NOT NULL AND food_id NOT IN (SELECT food_id FROM food_items)),
g AS (SELECT entry_id, list_sort(list(DISTINCT rule)) AS rules FROM r GROUP BY entry_id)
SELECT e.entry_id, g.entry_id IS NULL AS valid, coalesce(g.rules, []::VARCHAR[]) AS rules
FROM (SELECT DISTINCT entry_id FROM consumption) e LEFT JOIN g ON g.entry_id = e.entry_id
