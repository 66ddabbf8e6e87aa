-- Weekly US product sales (from equivalents) per product and current flag.
SELECT p.mp_id, c.week_end_date,
       COALESCE(COALESCE(p.first_sale_date, p.release_date) + INTERVAL 18 MONTH >= f.report_date, false) AS is_current,
       CAST(SUM(CAST(f.equivalent_quantity AS DECIMAL(28,12))) AS DOUBLE) AS product_sales
FROM daily_fact f
JOIN chart_calendar c ON c.datename = f.report_date
JOIN product p ON p.mp_id = f.item_id
WHERE f.item_type = 'MP' AND f.metric_category = 'ProductSales' AND f.country_code = 'US' AND c.yearid >= 2024
  AND c.week_end_date >= DATE '2023-12-29' AND c.week_end_date < DATE '2025-08-18'
GROUP BY ALL
