-- Four rounded volumes per ancestor unit, country, week and age bucket, plus Overall.
WITH r AS (SELECT DISTINCT b.week_end_date AS r FROM chart_calendar a JOIN chart_calendar b ON b.weekid = a.previousweekid WHERE a.datename = DATE '2025-08-18'),
agg AS (
    SELECT child_bu_id AS bu_id, MAX(level) AS depth,
           MAX(CASE WHEN level = 1 THEN parent_bu_id END) AS p1, MAX(CASE WHEN level = 2 THEN parent_bu_id END) AS p2,
           MAX(CASE WHEN level = 3 THEN parent_bu_id END) AS p3, MAX(CASE WHEN level = 4 THEN parent_bu_id END) AS p4
    FROM unit_closure, r WHERE start_date <= r.r AND end_date >= r.r
    GROUP BY child_bu_id
),
lv AS (
    SELECT bu_id, depth,
           CASE depth WHEN 1 THEN bu_id WHEN 2 THEN p2 WHEN 3 THEN p3 WHEN 4 THEN p4 END AS level_1_bu_id,
           CASE depth WHEN 1 THEN bu_id WHEN 2 THEN p1 WHEN 3 THEN p2 WHEN 4 THEN p3 END AS level_2_bu_id,
           CASE depth WHEN 1 THEN bu_id WHEN 2 THEN p1 WHEN 3 THEN p1 WHEN 4 THEN p2 END AS level_3_bu_id
    FROM agg
),
named AS (SELECT bu_id, name FROM business_unit, r WHERE start_date <= r.r AND end_date >= r.r),
unit_levels AS (
    SELECT lv.bu_id, lv.depth, u.name AS unit_name, lv.level_1_bu_id, n1.name AS level_1_name,
           lv.level_2_bu_id, n2.name AS level_2_name, lv.level_3_bu_id, n3.name AS level_3_name
    FROM lv JOIN named u ON u.bu_id = lv.bu_id JOIN named n1 ON n1.bu_id = lv.level_1_bu_id
    JOIN named n2 ON n2.bu_id = lv.level_2_bu_id JOIN named n3 ON n3.bu_id = lv.level_3_bu_id
),
weeks AS (SELECT DISTINCT weekid, week_end_date, yearid, weeknum FROM chart_calendar),
owners AS (SELECT DISTINCT bu_id AS owner_bu_id, country_code FROM business_unit, r WHERE start_date <= r.r AND end_date >= r.r),
credit_edges AS (SELECT child_bu_id AS owner_bu_id, parent_bu_id AS bu_id FROM unit_closure, r WHERE start_date <= r.r AND end_date >= r.r),
credit AS (
    SELECT e.owner_bu_id, o.country_code, e.bu_id, u.name AS label_name
    FROM credit_edges e JOIN owners o USING (owner_bu_id) JOIN business_unit u ON u.bu_id = e.bu_id
),
bucketed AS (
    SELECT c.bu_id, c.label_name, f.country_code, w.week_end_date, w.yearid, w.weeknum,
           CASE WHEN f.release_age < 18 THEN 'Current' ELSE 'Catalog' END AS release_age,
           ROUND(SUM(CASE WHEN f.service_type <> 'Interactive' THEN CAST(f.equivalent_quantity AS DECIMAL(28,12)) ELSE 0 END)) AS album_equivalent,
           SUM(CASE WHEN f.metric_category = 'Streams' AND f.service_type <> 'Interactive' THEN f.quantity ELSE 0 END) AS streams,
           SUM(CASE WHEN f.metric_category = 'RecordingSales' THEN f.quantity ELSE 0 END) AS song_sales,
           SUM(CASE WHEN f.metric_category = 'ProductSales' THEN f.quantity ELSE 0 END) AS product_sales
    FROM weekly_fact f
    JOIN weeks w ON w.weekid = f.week_id
    JOIN credit c ON c.owner_bu_id = f.owner_bu_id AND c.country_code = f.country_code
    WHERE f.market_id = -1 AND f.genre_client_domain = 'main' 
    GROUP BY ALL
),
credited AS (
    SELECT bu_id, label_name, country_code, week_end_date, yearid, weeknum, release_age,
           CAST(album_equivalent AS DOUBLE) AS album_equivalent, CAST(streams AS BIGINT) AS streams,
           CAST(song_sales AS BIGINT) AS song_sales, CAST(product_sales AS BIGINT) AS product_sales
    FROM bucketed
    UNION ALL
    SELECT bu_id, label_name, country_code, week_end_date, yearid, weeknum, 'Overall',
           CAST(SUM(album_equivalent) AS DOUBLE), CAST(SUM(streams) AS BIGINT),
           CAST(SUM(song_sales) AS BIGINT), CAST(SUM(product_sales) AS BIGINT)
    FROM bucketed GROUP BY bu_id, label_name, country_code, week_end_date, yearid, weeknum
),
roots AS (SELECT DISTINCT bu_id FROM unit_levels WHERE depth = 1),
universe_sums AS (
    SELECT country_code, week_end_date, yearid, weeknum, release_age,
           SUM(album_equivalent) AS a_ae, SUM(streams) AS a_st, SUM(song_sales) AS a_ss, SUM(product_sales) AS a_ps,
           SUM(CASE WHEN label_name IS DISTINCT FROM 'Under Review' THEN album_equivalent ELSE 0 END) AS x_ae,
           SUM(CASE WHEN label_name IS DISTINCT FROM 'Under Review' THEN streams ELSE 0 END) AS x_st,
           SUM(CASE WHEN label_name IS DISTINCT FROM 'Under Review' THEN song_sales ELSE 0 END) AS x_ss,
           SUM(CASE WHEN label_name IS DISTINCT FROM 'Under Review' THEN product_sales ELSE 0 END) AS x_ps
    FROM credited WHERE bu_id IN (SELECT bu_id FROM roots)
    GROUP BY ALL
),
universe AS (
    SELECT CAST(NULL AS VARCHAR) AS bu_id, 'Total Universe' AS label_name, country_code, week_end_date, yearid, weeknum,
           release_age, CAST(a_ae AS DOUBLE) AS album_equivalent, CAST(a_st AS BIGINT) AS streams,
           CAST(a_ss AS BIGINT) AS song_sales, CAST(a_ps AS BIGINT) AS product_sales
    FROM universe_sums
    UNION ALL
    SELECT NULL, 'Total Universe (Excl Under Review)', country_code, week_end_date, yearid, weeknum,
           release_age, CAST(x_ae AS DOUBLE), CAST(x_st AS BIGINT), CAST(x_ss AS BIGINT), CAST(x_ps AS BIGINT)
    FROM universe_sums
)
SELECT * FROM credited
