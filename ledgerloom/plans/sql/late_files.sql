-- Candidate files that landed after the first run following their feed day had started.
WITH c AS (
  SELECT file_id, zone, modified_at,
         TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), 'sales_(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day
  FROM landed_files WHERE regexp_matches(path, '^incoming/[^/]+\.csv$')
), d AS (
  SELECT c.file_id, c.modified_at, r.run_id, r.started_at,
         row_number() OVER (PARTITION BY c.file_id ORDER BY r.started_at, r.run_id) AS rn
  FROM c JOIN runs r ON r.zone = c.zone AND r.started_at >= CAST(c.day + INTERVAL 1 DAY AS TIMESTAMP)
  WHERE c.day IS NOT NULL
)
SELECT file_id, run_id AS due_run_id,
       CAST(epoch(modified_at) - epoch(started_at) AS BIGINT) AS delay_seconds
FROM d WHERE rn = 1 AND modified_at > started_at
