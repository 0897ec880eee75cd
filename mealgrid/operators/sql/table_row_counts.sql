-- Stored rows of the three main tables.
SELECT 'Users' AS table_name, count(*) AS count FROM users
UNION ALL SELECT 'Food Items', count(*) FROM food_items
UNION ALL SELECT 'Consumption', count(*) FROM consumption
