-- With an empty term every food matches: the first 20 by name, then id.
SELECT row_number() OVER (ORDER BY food_name, food_id) AS rank, food_id, food_name FROM food_items
ORDER BY food_name, food_id LIMIT 20
