-- The catalog under the schema with the owner column.
SELECT * FROM food_items
