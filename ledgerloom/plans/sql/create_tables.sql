-- Creating the tables over stored data keeps the aggregate table as it was.
SELECT sale_date, product_id, total_qty, total_revenue FROM daily_totals
