-- Rows per week, and rows and quantity loaded at or after midnight of week end + 3 days.
WITH weeks AS (SELECT DISTINCT weekid, week_end_date FROM chart_calendar)
SELECT w.week_end_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE f.loaded_at >= CAST(w.week_end_date + 3 AS TIMESTAMP)) AS late_rows,
       CAST(COALESCE(SUM(f.quantity) FILTER (WHERE f.loaded_at >= CAST(w.week_end_date + 3 AS TIMESTAMP)), 0) AS BIGINT) AS late_quantity
FROM weekly_fact f JOIN weeks w ON w.weekid = f.week_id
GROUP BY 1
