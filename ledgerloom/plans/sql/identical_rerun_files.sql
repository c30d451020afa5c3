-- Non-empty files whose lines equal those of an earlier file of the same zone.
WITH f AS (SELECT file_id, zone, modified_at FROM landed_files WHERE n_bytes > 0),
b AS (SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS body, COUNT(*) AS n
      FROM feed_lines GROUP BY file_id),
r AS (
  SELECT f.file_id,
         first_value(f.file_id) OVER (PARTITION BY f.zone, b.body, b.n
                                      ORDER BY f.modified_at, f.file_id) AS original_id
  FROM f JOIN b USING (file_id)
)
SELECT file_id, original_id FROM r WHERE file_id <> original_id
