-- Cleaned foods numbered above the catalog, or nothing when any row is bad or its name is taken.
WITH a AS (SELECT source_file, line_no, food AS food_name, caloric_value AS calories, protein, carbohydrates AS carbs,
       fat, dietary_fiber AS fiber, sugars, nutrition_density
FROM food_file_rows
UNION ALL
SELECT source_file, line_no, name, calories, protein, carbs, fat, fiber, sugar, CAST(NULL AS VARCHAR)
FROM food_file_rows_alt),
p AS (SELECT source_file, line_no, regexp_replace(food_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS food_name,
  CASE WHEN calories IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(calories, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(calories, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(calories, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS calories,
  CASE WHEN protein IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(protein, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(protein, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(protein, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS protein,
  CASE WHEN carbs IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(carbs, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(carbs, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(carbs, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS carbs,
  CASE WHEN fat IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(fat, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(fat, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(fat, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS fat,
  CASE WHEN fiber IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(fiber, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(fiber, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(fiber, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS fiber,
  CASE WHEN sugars IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(sugars, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(sugars, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(sugars, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS sugars,
  CASE WHEN nutrition_density IS NULL THEN CAST(0 AS DECIMAL(10,2)) WHEN regexp_full_match(lower(regexp_replace(nutrition_density, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[+-]?(inf|infinity)') THEN NULL WHEN NOT regexp_full_match(regexp_replace(nutrition_density, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN CAST(0 AS DECIMAL(10,2)) ELSE TRY_CAST(round(TRY_CAST(regexp_replace(nutrition_density, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS nutrition_density
  FROM a WHERE food_name IS NOT NULL AND food_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND length(regexp_replace(food_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY food_name ORDER BY source_file COLLATE "binary", line_no) AS rk FROM p),
e AS (SELECT * FROM r WHERE rk = 1),
ok AS (SELECT (SELECT count(*) FROM e WHERE calories < 0 OR protein < 0 OR carbs < 0 OR fat < 0 OR fiber < 0 OR sugars < 0
   OR calories IS NULL OR protein IS NULL OR carbs IS NULL OR fat IS NULL OR fiber IS NULL OR sugars IS NULL OR nutrition_density IS NULL) = 0 AND (SELECT count(*) FROM e WHERE food_name IN (SELECT food_name FROM food_items)) = 0 AS ok)
SELECT (SELECT max(food_id) FROM food_items) + row_number() OVER (ORDER BY source_file COLLATE "binary", line_no) AS food_id,
       food_name, calories, protein, carbs, fat, fiber, sugars, nutrition_density,
       TIMESTAMP '2024-07-01 00:00:00' AS created_at, CAST(NULL AS BIGINT) AS created_by_user_id
FROM e WHERE (SELECT ok FROM ok)
