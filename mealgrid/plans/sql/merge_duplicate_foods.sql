-- Foods that go because a food with a lower id has the same folded name, and their entries.
WITH f AS (SELECT food_id, lower(regexp_replace(food_name, '^\s+|\s+$', '', 'g')) AS name FROM food_items),
d AS (SELECT food_id, min(food_id) OVER (PARTITION BY name) AS kept_food_id FROM f WHERE name <> '')
SELECT d.food_id, d.kept_food_id, count(DISTINCT c.entry_id) AS entries_moved
FROM d LEFT JOIN consumption c USING (food_id) WHERE d.food_id <> d.kept_food_id GROUP BY ALL
