-- Stored integer health score of each create request of a known food.
WITH r AS (SELECT DISTINCT ON (request_seq) * FROM entry_requests WHERE op = 'create' ORDER BY request_seq),
q AS (SELECT r.request_seq, r.food_id, CASE WHEN list_contains(r.set_fields, 'portion_size') AND r.portion_size IS NOT NULL THEN r.portion_size ELSE CAST(1 AS DECIMAL(10,2)) END AS portion, f.calories, f.protein, f.carbs, f.fat, f.fiber, f.sugars
      FROM r JOIN food_items f ON f.food_id = r.food_id)
SELECT request_seq, CAST(CASE WHEN (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE)) <= 0 THEN 0 WHEN least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE) - floor(least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) <= 0.495e0 THEN floor(least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) WHEN least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE) - floor(least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) >= 0.505e0 THEN floor(least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) + 1 ELSE floor(least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) + CAST(floor(least(greatest(70.0::DOUBLE + ((CAST(protein AS DOUBLE) * CAST(portion AS DOUBLE)) / (CAST(calories AS DOUBLE) * CAST(portion AS DOUBLE))) * 50.0::DOUBLE + (CAST(fiber AS DOUBLE) * CAST(portion AS DOUBLE)) * 5.0::DOUBLE - (CAST(sugars AS DOUBLE) * CAST(portion AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) AS BIGINT) % 2 END AS INTEGER) AS health_score FROM q
