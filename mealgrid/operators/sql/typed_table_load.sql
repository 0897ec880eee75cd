-- Every stored row, repeats kept, already in the typed schema.
SELECT * FROM consumption
