-- Data lines whose field count differs from the header's, and blank lines.
WITH c AS (SELECT file_id FROM landed_files WHERE regexp_matches(path, '^incoming/[^/]+\.csv$')),
h AS (
  SELECT l.file_id, list_transform(
           CASE WHEN strpos(l.line, '"') = 0 THEN string_split(l.line, ',')
                ELSE regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
           lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                     THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END) AS names
  FROM feed_lines l JOIN c USING (file_id) WHERE l.line_no = 1
),
d AS (
  SELECT l.file_id, l.line_no, l.line,
         CASE WHEN l.line = '' THEN 0 ELSE len(list_transform(
           CASE WHEN strpos(l.line, '"') = 0 THEN string_split(l.line, ',')
                ELSE regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
           lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                     THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END)) END AS fields,
         len(h.names) AS header_fields
  FROM feed_lines l JOIN h USING (file_id) WHERE l.line_no > 1
)
SELECT file_id, line_no,
       CASE WHEN line = '' THEN 'blank' WHEN fields < header_fields THEN 'short' ELSE 'long' END AS kind,
       CAST(fields AS INTEGER) AS fields, CAST(header_fields AS INTEGER) AS header_fields
FROM d WHERE line = '' OR fields <> header_fields
