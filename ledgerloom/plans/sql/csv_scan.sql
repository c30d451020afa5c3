-- Raw text cells of every data line of every candidate file, bound by header name.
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
  SELECT l.file_id, l.line_no, list_transform(
           CASE WHEN strpos(l.line, '"') = 0 THEN string_split(l.line, ',')
                ELSE regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
           lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                     THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END) AS f, h.names
  FROM feed_lines l JOIN h USING (file_id) WHERE l.line_no > 1 AND l.line <> ''
),
cells AS (
  SELECT file_id, line_no,
         f[list_position(names, 'date')] AS date,
         f[list_position(names, 'product_id')] AS product_id,
         f[list_position(names, 'quantity')] AS quantity,
         f[list_position(names, 'price')] AS price,
         len(f) > len(names) AS extra
  FROM d
)
SELECT file_id, line_no, date, product_id, quantity, price, extra FROM cells
