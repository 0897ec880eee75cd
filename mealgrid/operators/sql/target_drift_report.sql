-- Users whose stored target is missing or differs from the formula.
WITH b AS (SELECT user_id, target_calories, CASE WHEN height_unit = 'in' THEN CAST(height_value AS DOUBLE) * 2.54::DOUBLE ELSE CAST(height_value AS DOUBLE) END AS cm, CASE WHEN weight_unit = 'lb' THEN CAST(weight_value AS DOUBLE) * 0.45359237::DOUBLE ELSE CAST(weight_value AS DOUBLE) END AS kg, CASE WHEN dietary_goal = 'weight_loss' THEN 0.80::DOUBLE WHEN dietary_goal = 'weight_gain' THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END AS m
           FROM users WHERE height_value IS NOT NULL AND weight_value IS NOT NULL),
c AS (SELECT user_id, target_calories AS stored_target,
             CAST(greatest(1200.0, least(4000.0, round_even((22.0::DOUBLE * kg + 6.0::DOUBLE * cm) * m / 10.0::DOUBLE, 0) * 10.0)) AS INTEGER) AS computed_target
      FROM b)
SELECT user_id, stored_target, computed_target, stored_target - computed_target AS difference
FROM c WHERE stored_target IS NULL OR stored_target <> computed_target
