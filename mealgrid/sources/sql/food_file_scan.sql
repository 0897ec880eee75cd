-- Per drop and group number 1..5: presence, layout, rows and rank among present files.
WITH f AS (SELECT source_file, 'first' AS layout, count(*) AS n FROM food_file_rows GROUP BY source_file
           UNION ALL SELECT source_file, 'second', count(*) FROM food_file_rows_alt GROUP BY source_file),
g AS (SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS drop,
             regexp_extract(source_file, 'FOOD-DATA-GROUP(\d+)\.csv$', 1) AS k, layout, n FROM f),
p AS (SELECT drop, CAST(k AS INTEGER) AS group_no, min(layout) AS layout, sum(n) AS n FROM g WHERE k <> '' GROUP BY drop, CAST(k AS INTEGER)),
rk AS (SELECT *, row_number() OVER (ORDER BY drop COLLATE "binary", group_no) AS file_rank FROM p),
s AS (SELECT DISTINCT g.drop, x.group_no FROM g, (VALUES (1), (2), (3), (4), (5)) AS x(group_no))
SELECT s.drop, s.group_no, rk.n IS NOT NULL AS present, rk.layout, coalesce(rk.n, 0) AS row_count, rk.file_rank
FROM s LEFT JOIN rk ON rk.drop = s.drop AND rk.group_no = s.group_no
