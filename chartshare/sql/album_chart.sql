WITH units AS (
    SELECT c.week_end_date, f.item_id AS mrelg_id, a.title,
           round(sum(CAST(f.equivalent_quantity AS DECIMAL(38, 12))), 4)::DOUBLE AS units
    FROM daily_fact f
    JOIN (SELECT DISTINCT datename, week_end_date FROM chart_calendar) c ON c.datename = f.report_date
    JOIN album a ON a.mrelg_id = f.item_id
    WHERE f.item_type = 'MRELG' AND f.country_code = 'US'
      AND a.release_type = 'Album' AND a.compilation_type <> 'Multi Artist'
      AND c.week_end_date < DATE '2025-08-20' - 2
    GROUP BY ALL
), chart AS (
    SELECT *, row_number() OVER (PARTITION BY week_end_date ORDER BY units DESC, mrelg_id) AS rank
    FROM units WHERE units > 0
    QUALIFY rank <= 100
)
SELECT t.week_end_date, t.rank::INT AS rank, t.mrelg_id, t.title, t.units, p.rank::INT AS previous_rank,
       (SELECT min(h.rank) FROM chart h WHERE h.mrelg_id = t.mrelg_id AND h.week_end_date <= t.week_end_date)::INT AS peak_rank,
       (SELECT count(*) FROM chart h WHERE h.mrelg_id = t.mrelg_id AND h.week_end_date <= t.week_end_date)::INT AS weeks_on_chart
FROM chart t
LEFT JOIN chart p ON p.mrelg_id = t.mrelg_id AND p.week_end_date = t.week_end_date - 7
