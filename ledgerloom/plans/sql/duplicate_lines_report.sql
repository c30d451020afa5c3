-- Data lines repeated byte for byte within a candidate file.
SELECT l.file_id, l.line, CAST(COUNT(*) AS BIGINT) AS copies, MIN(l.line_no) AS first_line
FROM feed_lines l JOIN landed_files f USING (file_id)
WHERE regexp_matches(f.path, '^incoming/[^/]+\.csv$') AND l.line_no > 1 AND l.line <> ''
GROUP BY l.file_id, l.line
HAVING COUNT(*) > 1
