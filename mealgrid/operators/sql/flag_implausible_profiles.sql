-- Height outside 100..250 cm or weight outside 30..300 kg; null without both.
WITH b AS (SELECT user_id, CASE WHEN height_unit = 'in' THEN CAST(height_value AS DOUBLE) * 2.54::DOUBLE ELSE CAST(height_value AS DOUBLE) END AS cm, CASE WHEN weight_unit = 'lb' THEN CAST(weight_value AS DOUBLE) * 0.45359237::DOUBLE ELSE CAST(weight_value AS DOUBLE) END AS kg FROM users)
SELECT user_id, CASE WHEN cm IS NULL OR kg IS NULL THEN NULL
                     ELSE cm < 100 OR cm > 250 OR kg < 30 OR kg > 300 END AS implausible
FROM b
