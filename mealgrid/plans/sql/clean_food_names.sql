-- Names stripped of surrounding white space; missing or empty names dropped.
WITH a AS (SELECT source_file, line_no, food AS food_name, caloric_value AS calories, protein, carbohydrates AS carbs,
       fat, dietary_fiber AS fiber, sugars, nutrition_density
FROM food_file_rows
UNION ALL
SELECT source_file, line_no, name, calories, protein, carbs, fat, fiber, sugar, CAST(NULL AS VARCHAR)
FROM food_file_rows_alt)
SELECT source_file, line_no, regexp_replace(food_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS food_name FROM a
WHERE food_name IS NOT NULL AND food_name NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND length(regexp_replace(food_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) > 0
