-- Single-artist full albums with at least ten US equivalents between as_of - 9 and as_of - 2.
WITH eligible AS (
    SELECT w.mrelg_id, CAST(w.units AS DOUBLE) AS units, CAST(COALESCE(w.ps, 0) AS BIGINT) AS product_sales
    FROM (
        SELECT item_id AS mrelg_id,
               SUM(CAST(equivalent_quantity AS DECIMAL(28,12))) AS units,
               SUM(CASE WHEN metric_category = 'ProductSales' THEN quantity END) AS ps
        FROM daily_fact
        WHERE item_type = 'MRELG' AND country_code = 'US'
          AND report_date BETWEEN DATE '2025-08-11' AND DATE '2025-08-18'
        GROUP BY item_id
    ) w
    WHERE w.units >= 10
      AND w.mrelg_id IN (SELECT mrelg_id FROM album
                         WHERE release_type = 'Album' AND compilation_type IS NOT NULL
                           AND compilation_type <> 'Multi Artist')
)
SELECT * FROM eligible
