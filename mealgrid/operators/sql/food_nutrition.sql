-- First 20 foods by name, then id, with catalog values under average-style names.
SELECT row_number() OVER (ORDER BY food_name, food_id) AS rank, food_id, food_name,
       calories AS avg_calories, protein AS avg_protein, carbs AS avg_carbs, fat AS avg_fat
FROM food_items ORDER BY food_name, food_id LIMIT 20
