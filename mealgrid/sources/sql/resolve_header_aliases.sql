-- Both layouts under the eight canonical columns, values unchanged.
SELECT source_file, line_no, food AS food_name, caloric_value AS calories, protein, carbohydrates AS carbs,
       fat, dietary_fiber AS fiber, sugars, nutrition_density
FROM food_file_rows
UNION ALL
SELECT source_file, line_no, name, calories, protein, carbs, fat, fiber, sugar, CAST(NULL AS VARCHAR)
FROM food_file_rows_alt
