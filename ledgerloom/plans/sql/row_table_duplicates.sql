-- Stored rows repeating every column but id.
SELECT sale_date, product_id, quantity, price,
       CAST(COUNT(*) AS BIGINT) AS copies, MIN(id) AS first_id, MAX(id) AS last_id
FROM clean_rows
GROUP BY sale_date, product_id, quantity, price
HAVING COUNT(*) > 1
