-- Top ten US recordings by streams per chart week, ties by smaller id.
WITH s AS (
    SELECT c.week_end_date, f.item_id, SUM(f.quantity) AS streams
    FROM daily_fact f JOIN chart_calendar c ON c.datename = f.report_date
    WHERE f.item_type = 'MR' AND f.metric_category = 'Streams' AND f.country_code = 'US'
    GROUP BY ALL
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week_end_date ORDER BY streams DESC, item_id) AS rk FROM s)
SELECT week_end_date, CAST(rk AS INTEGER) AS rank, item_id, CAST(streams AS BIGINT) AS streams FROM r WHERE rk <= 10
