-- Labels ranked by album equivalents within each hierarchy level, country, week and age bucket.
SELECT s.week_ending_date, s.year, s.week_num, s.country_code, s.release_age, d.level, s.bu_id, s.label_name,
       s.album_equivalent, s.album_equivalent_share,
       CAST(RANK() OVER (PARTITION BY s.week_ending_date, s.country_code, s.release_age, d.level
                         ORDER BY s.album_equivalent DESC) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY s.week_ending_date, s.country_code, s.release_age, d.level) AS INTEGER) AS labels
FROM weekly_unit_share s
JOIN (
    SELECT c.child_bu_id AS bu_id, CAST(MAX(c.level) AS INTEGER) AS level
    FROM unit_closure c,
         (SELECT DISTINCT b.week_end_date AS r
          FROM chart_calendar a JOIN chart_calendar b ON b.weekid = a.previousweekid
          WHERE a.datename = DATE '2025-08-18') r
    WHERE c.start_date <= r.r AND c.end_date >= r.r
    GROUP BY c.child_bu_id
) d ON d.bu_id = s.bu_id
WHERE s.bu_id IS NOT NULL
