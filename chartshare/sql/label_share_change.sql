-- Each label's album-equivalent share against the same series in the previous chart week.
SELECT s.week_ending_date, s.year, s.week_num, s.country_code, s.release_age, s.bu_id, s.label_name,
       s.album_equivalent, s.album_equivalent_share,
       p.album_equivalent AS previous_album_equivalent,
       p.album_equivalent_share AS previous_share,
       s.album_equivalent_share - p.album_equivalent_share AS share_change
FROM weekly_unit_share s
LEFT JOIN (
    SELECT a.week_end_date, MIN(b.week_end_date) AS prev_week
    FROM chart_calendar a JOIN chart_calendar b ON b.weekid = a.previousweekid
    GROUP BY a.week_end_date
) w ON w.week_end_date = s.week_ending_date
LEFT JOIN weekly_unit_share p
       ON p.bu_id IS NOT NULL
      AND p.week_ending_date = w.prev_week
      AND p.country_code IS NOT DISTINCT FROM s.country_code
      AND p.release_age = s.release_age
      AND p.bu_id = s.bu_id
WHERE s.bu_id IS NOT NULL
