-- One row per chart week.
SELECT DISTINCT weekid, week_end_date, yearid, weeknum FROM chart_calendar
