-- Weekly US equivalents counting rows loaded before midnight of week end + 3 days; later rows counted as late.
WITH d AS (
    SELECT f.*, c.week_end_date, f.loaded_at >= CAST(c.week_end_date + 3 AS TIMESTAMP) AS late
    FROM daily_fact f JOIN chart_calendar c ON c.datename = f.report_date
    WHERE f.country_code = 'US'
)
SELECT item_type, item_id, week_end_date,
       CAST(COALESCE(SUM(CAST(equivalent_quantity AS DECIMAL(28,12))) FILTER (WHERE NOT late), 0) AS DOUBLE) AS units,
       COUNT(*) FILTER (WHERE late) AS late_rows
FROM d GROUP BY ALL
HAVING COUNT(*) FILTER (WHERE NOT late) > 0
