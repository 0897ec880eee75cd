-- Catalog nutrients times the requested portion (default 1.00) for create requests of known foods.
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM entry_requests WHERE op = 'create' ORDER BY request_seq),
q AS (SELECT r.request_seq, r.food_id, CASE WHEN list_contains(r.set_fields, 'portion_size') AND r.portion_size IS NOT NULL THEN r.portion_size ELSE CAST(1 AS DECIMAL(10,2)) END AS portion, f.calories, f.protein, f.carbs, f.fat, f.fiber, f.sugars
      FROM r JOIN food_items f ON f.food_id = r.food_id)
SELECT request_seq, food_id, portion AS portion_size, CAST(round(calories * portion, 2) AS DECIMAL(10,2)) AS calories, CAST(round(protein * portion, 2) AS DECIMAL(10,2)) AS protein, CAST(round(carbs * portion, 2) AS DECIMAL(10,2)) AS carbs, CAST(round(fat * portion, 2) AS DECIMAL(10,2)) AS fat, CAST(round(fiber * portion, 2) AS DECIMAL(10,2)) AS fiber, CAST(round(sugars * portion, 2) AS DECIMAL(10,2)) AS sugars FROM q
