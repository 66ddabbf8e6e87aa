-- Closed weekly national stream totals per country and genre.
WITH weeks AS (SELECT DISTINCT weekid, week_end_date, yearid, weeknum FROM chart_calendar),
series AS (
    SELECT f.country_code, f.genre_id, w.week_end_date, w.yearid, w.weeknum, CAST(SUM(f.quantity) AS BIGINT) AS volume
    FROM weekly_fact f JOIN weeks w ON w.weekid = f.week_id
    WHERE f.market_id = -1 AND f.genre_client_domain = 'main' AND f.metric_category = 'Streams'
      AND f.service_type IS NOT NULL AND f.service_type <> 'Interactive' AND w.week_end_date < DATE '2025-08-18'
    GROUP BY ALL
),
rolling AS (
    SELECT country_code, genre_id, week_end_date, yearid, weeknum,
           AVG(volume) OVER (PARTITION BY country_code, genre_id ORDER BY week_end_date
                             ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS avg8
    FROM series
)
SELECT * FROM series
