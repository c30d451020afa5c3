-- Days between a zone's first and last delivered feed day with no sales file.
WITH d AS (
  SELECT DISTINCT zone,
         TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), 'sales_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day
  FROM landed_files WHERE regexp_matches(path, '^incoming/[^/]+\.csv$')
), d2 AS (SELECT * FROM d WHERE day IS NOT NULL),
span AS (SELECT zone, MIN(day) AS lo, MAX(day) AS hi FROM d2 GROUP BY zone),
every_day AS (
  SELECT zone, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
)
SELECT e.zone, e.day FROM every_day e
WHERE NOT EXISTS (SELECT 1 FROM d2 WHERE d2.zone = e.zone AND d2.day = e.day)
