-- Foods whose names agree after trimming white space and lower-casing.
WITH f AS (SELECT lower(regexp_replace(food_name, '^\s+|\s+$', '', 'g')) AS folded_name, food_id, food_name FROM food_items)
SELECT folded_name, list(food_id ORDER BY food_id) AS food_ids, list(food_name ORDER BY food_id) AS names
FROM f GROUP BY folded_name HAVING count(DISTINCT food_id) >= 2
