-- One row per entry (repeats are identical copies).
SELECT DISTINCT * FROM consumption
