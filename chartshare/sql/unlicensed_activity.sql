-- Weekly US units of items with consumption but no current owning right.
WITH active AS (
    SELECT * FROM rights
    WHERE right_type = 'VALID' AND bu_role = 'OWNER'
      AND ((entity_type = 'MP' AND end_date > DATE '2025-08-20')
           OR (entity_type = 'MR' AND (end_date IS NULL OR end_date > DATE '2025-08-20')))
)
SELECT f.item_type, f.item_id, c.week_end_date,
       COALESCE(SUM(f.equivalent_quantity), 0) AS units, COUNT(*) AS rows
FROM daily_fact f JOIN chart_calendar c ON c.datename = f.report_date
WHERE f.item_type IN ('MR', 'MP') AND f.country_code = 'US'
  AND NOT EXISTS (SELECT 1 FROM active a WHERE a.entity_type = f.item_type AND a.entity_id = f.item_id)
GROUP BY ALL
