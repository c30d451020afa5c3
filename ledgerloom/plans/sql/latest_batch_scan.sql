-- For each run, the newest candidate file of its zone modified at or before its start.
WITH c AS (
  SELECT * FROM landed_files WHERE regexp_matches(path, '^incoming/[^/]+\.csv$')
), j AS (
  SELECT r.run_id, c.file_id,
         row_number() OVER (PARTITION BY r.run_id
                            ORDER BY c.modified_at DESC, c.path DESC, c.file_id DESC) AS rn
  FROM runs r LEFT JOIN c ON c.zone = r.zone AND c.modified_at <= r.started_at
)
SELECT run_id, file_id FROM j WHERE rn = 1
