-- Per header position: the name and whether it binds a contract field.
WITH c AS (SELECT file_id FROM landed_files WHERE regexp_matches(path, '^incoming/[^/]+\.csv$')),
h AS (
  SELECT l.file_id, list_transform(
           CASE WHEN strpos(l.line, '"') = 0 THEN string_split(l.line, ',')
                ELSE regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
           lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                     THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END) AS names
  FROM feed_lines l JOIN c USING (file_id) WHERE l.line_no = 1
),
p AS (SELECT file_id, names, unnest(names) AS name, unnest(generate_series(1, len(names))) AS position FROM h)
SELECT file_id, CAST(position AS INTEGER) AS position, name,
       name IN ('date', 'product_id', 'quantity', 'price') AND list_position(names, name) = position AS kept
FROM p
