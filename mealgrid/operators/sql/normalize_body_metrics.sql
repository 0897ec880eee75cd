-- Height in centimetres and weight in kilograms per user.
SELECT user_id, CASE WHEN height_unit = 'in' THEN CAST(height_value AS DOUBLE) * 2.54::DOUBLE ELSE CAST(height_value AS DOUBLE) END AS height_cm, CASE WHEN weight_unit = 'lb' THEN CAST(weight_value AS DOUBLE) * 0.45359237::DOUBLE ELSE CAST(weight_value AS DOUBLE) END AS weight_kg FROM users
