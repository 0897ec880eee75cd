-- Entries, distinct eaters and calories of each catalog food in each month that has entries.
WITH e AS (SELECT DISTINCT entry_id, user_id, food_id, date, calories FROM consumption)
SELECT f.food_id, CAST(date_trunc('month', e.date) AS DATE) AS month, f.food_name, count(*) AS entries,
       count(DISTINCT e.user_id) AS eaters, sum(e.calories) AS total_calories
FROM e JOIN food_items f USING (food_id) GROUP BY ALL
