-- Percent of each entity held by each current owner.
WITH active AS (
    SELECT * FROM rights
    WHERE right_type = 'VALID' AND bu_role = 'OWNER'
      AND ((entity_type = 'MP' AND end_date > DATE '2025-08-20')
           OR (entity_type = 'MR' AND (end_date IS NULL OR end_date > DATE '2025-08-20')))
)
SELECT entity_type, entity_id, bu_id, SUM(share * 100) AS percent_owned FROM active GROUP BY ALL
