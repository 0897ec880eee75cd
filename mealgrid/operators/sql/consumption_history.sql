-- Per user, the latest 100 distinct entries of known foods.
WITH e AS (SELECT DISTINCT * FROM consumption),
j AS (SELECT e.*, f.food_name,
             row_number() OVER (PARTITION BY e.user_id ORDER BY e.date DESC, e.created_at DESC NULLS FIRST, e.entry_id DESC) AS rk
      FROM e JOIN food_items f ON f.food_id = e.food_id)
SELECT user_id, rk AS rank, entry_id, food_id, food_name, date, meal_type, portion_size,
       calories, protein, health_score, created_at
FROM j WHERE rk <= 100
