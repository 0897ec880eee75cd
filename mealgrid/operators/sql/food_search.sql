-- With no term every food matches: the first 100 by name, then id.
SELECT row_number() OVER (ORDER BY food_name, food_id) AS rank, * FROM food_items
ORDER BY food_name, food_id LIMIT 100
