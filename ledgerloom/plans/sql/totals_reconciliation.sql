-- Keys where stored daily totals and sums over stored rows disagree.
WITH s AS (
  SELECT sale_date, product_id,
         CAST(SUM(quantity) AS BIGINT) AS summed_qty,
         CAST(SUM(revenue) AS DECIMAL(24,2)) AS summed_revenue
  FROM clean_rows GROUP BY sale_date, product_id
)
SELECT COALESCE(d.sale_date, s.sale_date) AS sale_date,
       COALESCE(d.product_id, s.product_id) AS product_id,
       d.total_qty AS stored_qty, d.total_revenue AS stored_revenue,
       s.summed_qty, s.summed_revenue,
       CAST(d.total_revenue - s.summed_revenue AS DECIMAL(25,2)) AS diff_revenue
FROM daily_totals d FULL OUTER JOIN s
  ON d.sale_date = s.sale_date AND d.product_id = s.product_id
WHERE d.total_qty IS NULL OR s.summed_qty IS NULL
   OR d.total_qty <> s.summed_qty OR d.total_revenue <> s.summed_revenue
