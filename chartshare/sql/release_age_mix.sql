-- Current versus catalog share of national album equivalents per country and week.
WITH weeks AS (SELECT DISTINCT weekid, week_end_date FROM chart_calendar),
b AS (
    SELECT f.country_code, w.week_end_date,
           CASE WHEN f.release_age < 18 THEN 'Current' ELSE 'Catalog' END AS bucket,
           SUM(CAST(f.equivalent_quantity AS DECIMAL(28,12))) AS ae
    FROM weekly_fact f JOIN weeks w ON w.weekid = f.week_id
    WHERE f.market_id = -1 AND f.genre_client_domain = 'main'
      AND f.service_type IS NOT NULL AND f.service_type <> 'Interactive'
    GROUP BY ALL
),
p AS (SELECT *, (CAST(ae AS DOUBLE) / NULLIF(CAST(SUM(ae) OVER (PARTITION BY country_code, week_end_date) AS DOUBLE), 0)) * 100 AS pct FROM b)
SELECT country_code, week_end_date, bucket, CAST(ae AS DOUBLE) AS album_equivalent,
       COALESCE(sign(pct) * floor(abs(pct) * 10000 + 0.5) / 10000 + 0.0, 0) AS share
FROM p
