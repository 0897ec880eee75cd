-- Both layouts stacked by column name.
SELECT * FROM food_file_rows UNION ALL BY NAME SELECT * FROM food_file_rows_alt
