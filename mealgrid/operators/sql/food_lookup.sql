-- Catalog rows whose id some food request names.
SELECT * FROM food_items WHERE food_id IN (SELECT food_id FROM food_requests WHERE food_id IS NOT NULL)
