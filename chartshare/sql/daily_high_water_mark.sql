-- Latest stored week of the weekly recording table, or the backfill start.
WITH rec_weeks AS (
    SELECT r.mr_id, c.week_end_date,
           COALESCE(COALESCE(r.first_sale_date, r.first_stream_date) + INTERVAL 18 MONTH >= f.report_date, false) AS is_current,
           f.metric_category, f.quantity, f.equivalent_quantity
    FROM daily_fact f
    JOIN chart_calendar c ON c.datename = f.report_date
    JOIN recording r ON r.mr_id = f.item_id
    WHERE f.item_type = 'MR' AND f.country_code = 'US' AND c.yearid >= 2024
      AND c.week_end_date >= DATE '2023-12-29' AND c.week_end_date < DATE '2025-08-18'
),
recording_weekly_facts AS (
    SELECT mr_id, week_end_date, is_current,
           CAST(SUM(CASE WHEN metric_category = 'Streams' THEN quantity ELSE 0 END) AS BIGINT) AS streams,
           CAST(SUM(CASE WHEN metric_category = 'RecordingSales' THEN quantity ELSE 0 END) AS BIGINT) AS song_sales,
           CAST(COALESCE(SUM(CASE WHEN metric_category = 'Streams'
                                  THEN CAST(equivalent_quantity AS DECIMAL(28,12)) END), 0) AS DOUBLE) AS streaming_equivalent
    FROM rec_weeks GROUP BY mr_id, week_end_date, is_current
)
SELECT COALESCE(MAX(week_end_date), DATE '2023-12-29') AS mark FROM recording_weekly_facts
