-- The stored row table with its declared columns.
SELECT id, sale_date, product_id, quantity, price, revenue FROM clean_rows
