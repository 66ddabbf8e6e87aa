-- Units numbered in tree order, parents first.
WITH r AS (SELECT DISTINCT b.week_end_date AS r FROM chart_calendar a JOIN chart_calendar b ON b.weekid = a.previousweekid WHERE a.datename = DATE '2025-08-18'),
agg AS (
    SELECT child_bu_id AS bu_id, MAX(level) AS depth,
           MAX(CASE WHEN level = 1 THEN parent_bu_id END) AS p1, MAX(CASE WHEN level = 2 THEN parent_bu_id END) AS p2,
           MAX(CASE WHEN level = 3 THEN parent_bu_id END) AS p3, MAX(CASE WHEN level = 4 THEN parent_bu_id END) AS p4
    FROM unit_closure, r WHERE start_date <= r.r AND end_date >= r.r
    GROUP BY child_bu_id
),
lv AS (
    SELECT bu_id, depth,
           CASE depth WHEN 1 THEN bu_id WHEN 2 THEN p2 WHEN 3 THEN p3 WHEN 4 THEN p4 END AS level_1_bu_id,
           CASE depth WHEN 1 THEN bu_id WHEN 2 THEN p1 WHEN 3 THEN p2 WHEN 4 THEN p3 END AS level_2_bu_id,
           CASE depth WHEN 1 THEN bu_id WHEN 2 THEN p1 WHEN 3 THEN p1 WHEN 4 THEN p2 END AS level_3_bu_id
    FROM agg
),
named AS (SELECT bu_id, name FROM business_unit, r WHERE start_date <= r.r AND end_date >= r.r),
unit_levels AS (
    SELECT lv.bu_id, lv.depth, u.name AS unit_name, lv.level_1_bu_id, n1.name AS level_1_name,
           lv.level_2_bu_id, n2.name AS level_2_name, lv.level_3_bu_id, n3.name AS level_3_name
    FROM lv JOIN named u ON u.bu_id = lv.bu_id JOIN named n1 ON n1.bu_id = lv.level_1_bu_id
    JOIN named n2 ON n2.bu_id = lv.level_2_bu_id JOIN named n3 ON n3.bu_id = lv.level_3_bu_id
),
d AS (SELECT DISTINCT bu_id, depth, level_1_bu_id, level_2_bu_id, level_3_bu_id FROM unit_levels)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY
    level_1_bu_id NULLS LAST, CASE WHEN depth = 1 THEN 1 ELSE 2 END,
    level_2_bu_id NULLS LAST, CASE WHEN depth = 2 THEN 1 ELSE 2 END,
    level_3_bu_id NULLS LAST, CASE WHEN depth = 3 THEN 1 ELSE 2 END, bu_id NULLS LAST) AS INTEGER) AS display_order
FROM d
