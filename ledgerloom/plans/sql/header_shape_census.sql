-- Files, data lines, zones and landing days per distinct header.
WITH c AS (SELECT * FROM landed_files WHERE regexp_matches(path, '^incoming/[^/]+\.csv$')),
h AS (SELECT l.file_id, l.line AS header FROM feed_lines l JOIN c USING (file_id) WHERE l.line_no = 1),
n AS (SELECT file_id, COUNT(*) AS dl FROM feed_lines WHERE line_no > 1 AND line <> '' GROUP BY file_id)
SELECT header, CAST(COUNT(*) AS BIGINT) AS files,
       CAST(COALESCE(SUM(dl), 0) AS BIGINT) AS data_lines,
       CAST(COUNT(DISTINCT zone) AS BIGINT) AS zones,
       CAST(MIN(modified_at) AS DATE) AS first_day, CAST(MAX(modified_at) AS DATE) AS last_day
FROM h JOIN c USING (file_id) LEFT JOIN n USING (file_id)
GROUP BY header
