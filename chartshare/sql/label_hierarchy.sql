-- Top three ancestors of every unit, root first, as of 2025-08-20.
WITH edges AS (
    SELECT child_bu_id, parent_bu_id, level FROM unit_closure
    WHERE start_date <= DATE '2025-08-20' AND end_date > DATE '2025-08-20'
),
ranked AS (
    SELECT e.child_bu_id, c.name AS label_name, c.start_date AS cs, c.end_date AS ce,
           e.parent_bu_id, p.name AS pn,
           ROW_NUMBER() OVER (PARTITION BY e.child_bu_id
                              ORDER BY e.level DESC, c.start_date DESC, p.start_date DESC, e.parent_bu_id,
                                       c.name ASC NULLS LAST, p.name ASC NULLS LAST) AS rn,
           MAX(c.start_date) OVER (PARTITION BY e.child_bu_id) AS latest
    FROM edges e
    JOIN business_unit c ON c.bu_id = e.child_bu_id
    JOIN business_unit p ON p.bu_id = e.parent_bu_id
),
hierarchy AS (
    SELECT child_bu_id AS bu_id, label_name,
           MAX(CASE WHEN rn = 1 THEN pn END) AS level_1_distributor,
           MAX(CASE WHEN rn = 1 THEN parent_bu_id END) AS level_1_distributor_bu_id,
           MAX(CASE WHEN rn = 2 THEN pn END) AS level_2_distributor,
           MAX(CASE WHEN rn = 2 THEN parent_bu_id END) AS level_2_distributor_bu_id,
           MAX(CASE WHEN rn = 3 THEN pn END) AS level_3_distributor,
           MAX(CASE WHEN rn = 3 THEN parent_bu_id END) AS level_3_distributor_bu_id,
           cs AS start_date, ce AS end_date
    FROM ranked WHERE cs = latest
    GROUP BY child_bu_id, label_name, cs, ce
    QUALIFY ROW_NUMBER() OVER (PARTITION BY child_bu_id ORDER BY ce DESC, label_name ASC NULLS LAST) = 1
)
SELECT * FROM hierarchy
