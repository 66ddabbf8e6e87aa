-- Rights rows that make a unit the current owner on 2025-08-20.
WITH active AS (
    SELECT * FROM rights
    WHERE right_type = 'VALID' AND bu_role = 'OWNER'
      AND ((entity_type = 'MP' AND end_date > DATE '2025-08-20')
           OR (entity_type = 'MR' AND (end_date IS NULL OR end_date > DATE '2025-08-20')))
)
SELECT * FROM active
