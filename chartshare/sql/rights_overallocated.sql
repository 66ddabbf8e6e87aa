-- Entities whose current owners hold more than 100 percent together.
WITH active AS (
    SELECT * FROM rights
    WHERE right_type = 'VALID' AND bu_role = 'OWNER'
      AND ((entity_type = 'MP' AND end_date > DATE '2025-08-20')
           OR (entity_type = 'MR' AND (end_date IS NULL OR end_date > DATE '2025-08-20')))
)
SELECT entity_type, entity_id, SUM(share * 100) AS total_percent, COUNT(DISTINCT bu_id) AS owners
FROM active GROUP BY ALL HAVING SUM(share * 100) > 100 + 1e-9
