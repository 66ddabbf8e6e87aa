-- Weekly US album equivalents per owner, each item split among its owners by percent owned.
WITH owners AS (
    SELECT item_type, item_id, owner_bu_id, percent_owned / SUM(percent_owned) OVER (PARTITION BY item_type, item_id) AS part,
           SUM(percent_owned) OVER (PARTITION BY item_type, item_id) AS held
    FROM (SELECT 'MR' AS item_type, mr_id AS item_id, owner_bu_id, percent_owned FROM recording_ownership
          UNION ALL SELECT 'MP', mp_id, owner_bu_id, percent_owned FROM product_ownership)
),
items AS (
    SELECT 'MR' AS item_type, mr_id AS item_id, COALESCE(first_sale_date, first_stream_date) AS released FROM recording
    UNION ALL SELECT 'MP', mp_id, COALESCE(first_sale_date, release_date) FROM product
),
rows AS (
    SELECT f.item_type, f.item_id, c.week_end_date, f.metric_category,
           COALESCE(i.released + INTERVAL 18 MONTH >= f.report_date, false) AS is_current,
           COALESCE(f.equivalent_quantity, 0) AS units
    FROM daily_fact f
    JOIN chart_calendar c ON c.datename = f.report_date
    JOIN items i ON i.item_type = f.item_type AND i.item_id = f.item_id
    WHERE f.country_code = 'US' AND c.yearid >= 2024
      AND c.week_end_date >= DATE '2023-12-29' AND c.week_end_date < DATE '2025-08-18'
      AND (f.item_type = 'MR' OR f.metric_category = 'ProductSales')
),
split AS (
    SELECT o.owner_bu_id, r.week_end_date, r.is_current,
           SUM(CASE WHEN r.item_type = 'MP' THEN r.units * COALESCE(o.part, 1) ELSE 0 END) AS product_sales,
           SUM(CASE WHEN r.item_type = 'MR' AND r.metric_category = 'RecordingSales'
                    THEN r.units * COALESCE(o.part, 1) ELSE 0 END) AS song_sale_equivalent,
           SUM(CASE WHEN r.item_type = 'MR' AND r.metric_category = 'Streams'
                    THEN r.units * COALESCE(o.part, 1) ELSE 0 END) AS streaming_equivalent
    FROM rows r LEFT JOIN (SELECT * FROM owners WHERE held > 0) o ON o.item_type = r.item_type AND o.item_id = r.item_id
    GROUP BY ALL
)
SELECT s.owner_bu_id, h.label_name, s.week_end_date, s.is_current,
       s.product_sales + s.song_sale_equivalent + s.streaming_equivalent AS album_equivalent,
       s.product_sales, s.song_sale_equivalent, s.streaming_equivalent
FROM split s LEFT JOIN label_hierarchy h ON h.bu_id = s.owner_bu_id
