-- Weekly totals per item, country, week and metric over the whole daily feed.
SELECT f.item_type, f.item_id, f.country_code, c.week_end_date, f.metric_category,
       CAST(SUM(f.quantity) AS BIGINT) AS quantity,
       CAST(SUM(CAST(f.equivalent_quantity AS DECIMAL(28,12))) AS DOUBLE) AS equivalent_quantity,
       COUNT(*) AS rows
FROM daily_fact f JOIN chart_calendar c ON c.datename = f.report_date
GROUP BY ALL
