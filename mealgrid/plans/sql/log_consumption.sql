-- Create requests: first failing check, or the new entry numbered above the log.
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM entry_requests WHERE op = 'create' ORDER BY request_seq),
x AS (SELECT r.*, CASE WHEN r.actor_role = 'admin' THEN r.user_id ELSE r.actor_id END AS target,
             CASE WHEN list_contains(r.set_fields, 'portion_size') AND r.portion_size IS NOT NULL THEN r.portion_size ELSE CAST(1 AS DECIMAL(10,2)) END AS portion, CASE WHEN r.meal_type = '' THEN NULL ELSE r.meal_type END AS meal,
             f.food_id AS known_food, f.calories AS fc, f.protein AS fp, f.carbs AS fcb, f.fat AS ff, f.fiber AS ffi, f.sugars AS fs
      FROM r LEFT JOIN food_items f ON f.food_id = r.food_id),
y AS (SELECT x.*, u.user_id AS known_user,
             CAST(round(fc * portion, 2) AS DECIMAL(10,2)) AS s_calories, CAST(round(fp * portion, 2) AS DECIMAL(10,2)) AS s_protein,
             CAST(round(fcb * portion, 2) AS DECIMAL(10,2)) AS s_carbs, CAST(round(ff * portion, 2) AS DECIMAL(10,2)) AS s_fat,
             CAST(round(ffi * portion, 2) AS DECIMAL(10,2)) AS s_fiber, CAST(round(fs * portion, 2) AS DECIMAL(10,2)) AS s_sugars
      FROM x LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON u.user_id = x.target),
z AS (SELECT y.*, CASE
        WHEN NOT list_contains(y.set_fields, 'food_id') OR y.food_id IS NULL OR NOT list_contains(y.set_fields, 'date') OR y.date IS NULL THEN 'missing_field'
        WHEN y.actor_role = 'admin' AND y.user_id IS NULL THEN 'no_user'
        WHEN known_user IS NULL THEN 'unknown_user'
        WHEN known_food IS NULL THEN 'unknown_food'
        WHEN y.date > CAST(y.submitted_at AS DATE) THEN 'future_date'
        WHEN portion <= 0 THEN 'bad_portion'
        WHEN meal IS NOT NULL AND meal NOT IN ('Breakfast', 'Lunch', 'Dinner', 'Snack') THEN 'bad_meal_type'
        WHEN s_calories < 0 OR s_protein < 0 OR s_carbs < 0 OR s_fat < 0 OR s_fiber < 0 OR s_sugars < 0 THEN 'negative_nutrient'
        WHEN s_calories = 0 AND s_protein = 0 AND s_carbs = 0 AND s_fat = 0 THEN 'no_nutrients'
      END AS reason FROM y),
k AS (SELECT request_seq, (SELECT max(entry_id) FROM consumption) + row_number() OVER (ORDER BY request_seq) AS entry_id
      FROM z WHERE reason IS NULL)
SELECT z.request_seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, k.entry_id,
       CASE WHEN reason IS NULL THEN target END AS user_id,
       CASE WHEN reason IS NULL THEN z.food_id END AS food_id,
       CASE WHEN reason IS NULL THEN z.date END AS date,
       CASE WHEN reason IS NULL THEN portion END AS portion_size,
       CASE WHEN reason IS NULL THEN s_calories END AS calories, CASE WHEN reason IS NULL THEN s_protein END AS protein,
       CASE WHEN reason IS NULL THEN s_carbs END AS carbs, CASE WHEN reason IS NULL THEN s_fat END AS fat,
       CASE WHEN reason IS NULL THEN s_fiber END AS fiber, CASE WHEN reason IS NULL THEN s_sugars END AS sugars,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE)) <= 0 THEN 0 WHEN least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE) - floor(least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) <= 0.495e0 THEN floor(least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) WHEN least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE) - floor(least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) >= 0.505e0 THEN floor(least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) + 1 ELSE floor(least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) + CAST(floor(least(greatest(70.0::DOUBLE + ((CAST(fp AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(fc AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(ffi AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(fs AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) AS BIGINT) % 2 END AS INTEGER) END AS health_score,
       CASE WHEN reason IS NULL THEN meal END AS meal_type,
       CASE WHEN reason IS NULL THEN z.submitted_at END AS created_at
FROM z LEFT JOIN k ON k.request_seq = z.request_seq
