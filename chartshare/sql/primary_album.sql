-- One eligible album per linked item: most product sales, then earliest date, then smallest id.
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
),
pr AS (SELECT DISTINCT from_id AS mp_id, to_id AS mrel_id FROM catalog_link WHERE link_type = 'product_release'),
ra AS (SELECT DISTINCT from_id AS mrel_id, to_id AS mrelg_id FROM catalog_link WHERE link_type = 'release_album'),
rp AS (SELECT DISTINCT from_id AS mr_id, to_id AS mp_id FROM catalog_link WHERE link_type = 'recording_product'),
product_albums AS (
    SELECT DISTINCT pr.mp_id, ra.mrelg_id FROM pr JOIN ra USING (mrel_id)
    WHERE ra.mrelg_id IN (SELECT mrelg_id FROM eligible)
),
recording_albums AS (
    SELECT DISTINCT rp.mr_id, pa.mrelg_id FROM rp JOIN product_albums pa USING (mp_id)
),
candidates AS (
    SELECT 'MR' AS item_type, mr_id AS item_id, mrelg_id FROM recording_albums
    UNION ALL
    SELECT 'MP', mp_id, mrelg_id FROM product_albums
),
ranked AS (
    SELECT c.item_type, c.item_id, c.mrelg_id,
           ROW_NUMBER() OVER (PARTITION BY c.item_type, c.item_id
                              ORDER BY e.product_sales DESC,
                                       COALESCE(a.first_sale_date, a.release_date, DATE '1900-01-01'),
                                       c.mrelg_id) AS rn
    FROM candidates c JOIN eligible e USING (mrelg_id) JOIN album a USING (mrelg_id)
)
SELECT item_type, item_id, mrelg_id FROM ranked WHERE rn = 1
