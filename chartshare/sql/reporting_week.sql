-- The chart week before the one holding as_of - 2 days.
SELECT DISTINCT b.weekid, b.week_end_date, b.yearid, b.weeknum
FROM chart_calendar a JOIN chart_calendar b ON b.weekid = a.previousweekid
WHERE a.datename = DATE '2025-08-18'
