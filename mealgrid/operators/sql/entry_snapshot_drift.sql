-- Entries of known foods whose stored nutrients or score differ from today's catalog.
WITH e AS (SELECT DISTINCT * FROM consumption),
j AS (SELECT e.*, coalesce(e.portion_size, CAST(1 AS DECIMAL(10,2))) AS por,
             f.calories AS f_calories, f.protein AS f_protein, f.carbs AS f_carbs, f.fat AS f_fat, f.fiber AS f_fiber, f.sugars AS f_sugars
      FROM e JOIN food_items f ON f.food_id = e.food_id),
r AS (SELECT j.*, TRY_CAST(round(f_calories * por, 2) AS DECIMAL(10,2)) AS n_calories,
       TRY_CAST(round(f_protein * por, 2) AS DECIMAL(10,2)) AS n_protein,
       TRY_CAST(round(f_carbs * por, 2) AS DECIMAL(10,2)) AS n_carbs,
       TRY_CAST(round(f_fat * por, 2) AS DECIMAL(10,2)) AS n_fat,
       TRY_CAST(round(f_fiber * por, 2) AS DECIMAL(10,2)) AS n_fiber,
       TRY_CAST(round(f_sugars * por, 2) AS DECIMAL(10,2)) AS n_sugars,
       CAST(CASE WHEN (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE)) <= 0 THEN 0 WHEN least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE) - floor(least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) <= 0.495e0 THEN floor(least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) WHEN least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE) - floor(least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) >= 0.505e0 THEN floor(least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) + 1 ELSE floor(least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) + CAST(floor(least(greatest(70.0::DOUBLE + ((CAST(f_protein AS DOUBLE) * CAST(por AS DOUBLE)) / (CAST(f_calories AS DOUBLE) * CAST(por AS DOUBLE))) * 50.0::DOUBLE + (CAST(f_fiber AS DOUBLE) * CAST(por AS DOUBLE)) * 5.0::DOUBLE - (CAST(f_sugars AS DOUBLE) * CAST(por AS DOUBLE)) * 2.5::DOUBLE, 0.0::DOUBLE), 100.0::DOUBLE)) AS BIGINT) % 2 END AS INTEGER) AS n_health_score FROM j),
z AS (SELECT entry_id, food_id, list_sort(list_filter([CASE WHEN calories IS DISTINCT FROM n_calories THEN 'calories' END, CASE WHEN protein IS DISTINCT FROM n_protein THEN 'protein' END, CASE WHEN carbs IS DISTINCT FROM n_carbs THEN 'carbs' END, CASE WHEN fat IS DISTINCT FROM n_fat THEN 'fat' END, CASE WHEN fiber IS DISTINCT FROM n_fiber THEN 'fiber' END, CASE WHEN sugars IS DISTINCT FROM n_sugars THEN 'sugars' END, CASE WHEN health_score IS DISTINCT FROM n_health_score THEN 'health_score' END], lambda x: x IS NOT NULL)) AS drift_fields FROM r)
SELECT * FROM z WHERE len(drift_fields) > 0
