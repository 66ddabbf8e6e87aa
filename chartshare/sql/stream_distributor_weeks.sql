-- Weekly US album equivalents and deliveries per distributor of each item's largest owner.
WITH owners AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_type, item_id ORDER BY percent_owned DESC, owner_bu_id) AS nth
    FROM (SELECT 'MR' AS item_type, mr_id AS item_id, owner_bu_id, percent_owned, level_1_distributor_bu_id FROM recording_ownership
          UNION ALL SELECT 'MP', mp_id, owner_bu_id, percent_owned, level_1_distributor_bu_id FROM product_ownership)
)
SELECT c.week_end_date, COALESCE(o.level_1_distributor_bu_id, 'N/A') AS distributor_bu_id,
       COALESCE(CAST(SUM(CAST(f.equivalent_quantity AS DECIMAL(28,12))) AS DOUBLE), 0) AS album_equivalent,
       COUNT(*) AS deliveries
FROM daily_fact f
JOIN chart_calendar c ON c.datename = f.report_date
LEFT JOIN owners o ON o.item_type = f.item_type AND o.item_id = f.item_id AND o.nth = 1
WHERE f.country_code = 'US' AND f.item_type IN ('MR', 'MP')
GROUP BY ALL
