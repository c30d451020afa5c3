-- Units and exact revenue per day and product over the stored row table.
SELECT sale_date, product_id,
       CAST(SUM(quantity) AS BIGINT) AS total_qty,
       CAST(SUM(revenue) AS DECIMAL(24,2)) AS total_revenue
FROM clean_rows
GROUP BY sale_date, product_id
