-- Top 20 foods by density (nulls first), then name, then id.
SELECT row_number() OVER (ORDER BY nutrition_density DESC NULLS FIRST, food_name, food_id) AS rank,
       food_id, food_name, nutrition_density, calories, protein, fiber, sugars
FROM food_items ORDER BY nutrition_density DESC NULLS FIRST, food_name, food_id LIMIT 20
