-- Running YTD stream totals per genre series and each genre's share of its country's running total.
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
),
ytd AS (
    SELECT country_code, genre_id, yearid, weeknum,
           SUM(volume) OVER (PARTITION BY country_code, genre_id, yearid ORDER BY weeknum) AS ytd
    FROM series
),
tot AS (
    SELECT *, (CAST(ytd AS DOUBLE) / NULLIF(CAST(SUM(ytd) OVER (PARTITION BY country_code, yearid, weeknum) AS DOUBLE), 0)) * 100 AS pct
    FROM ytd
)
SELECT country_code, genre_id, yearid, weeknum, CAST(ytd AS BIGINT) AS ytd,
       COALESCE(sign(pct) * floor(abs(pct) * 10000 + 0.5) / 10000 + 0.0, 0) AS share
FROM tot
