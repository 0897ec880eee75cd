-- Per food in the log: distinct entries, distinct eaters and calories over distinct entries.
WITH e AS (SELECT DISTINCT * FROM consumption)
SELECT food_id, count(*) AS entries, count(DISTINCT user_id) AS eaters,
       CAST(sum(calories) AS DECIMAL(20,2)) AS total_calories
FROM e GROUP BY food_id
