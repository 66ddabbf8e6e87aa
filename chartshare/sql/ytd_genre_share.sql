-- Running year-to-date volumes per unit and genre, with shares of the genre's market.
WITH running AS (
    SELECT week_ending_date, year, week_num, genre_id, genre_name, genre_level, country_code, release_age, bu_id, label_name,
           ROUND(SUM(streaming_total) OVER w, 6) AS streaming_total, ROUND(SUM(album_equivalent) OVER w, 6) AS album_equivalent,
           ROUND(SUM(product_sales) OVER w, 6) AS product_sales, ROUND(SUM(song_sale_equivalent) OVER w, 6) AS song_sale_equivalent,
           ROUND(SUM(streaming_equivalent) OVER w, 6) AS streaming_equivalent
    FROM weekly_unit_genre_share
    WINDOW w AS (PARTITION BY year, genre_id, country_code, release_age, bu_id ORDER BY week_num)
),
market AS (SELECT * FROM running WHERE bu_id IS NULL),
ratios AS (
    SELECT r.*, r.album_equivalent / NULLIF(m.album_equivalent, 0) * 100 AS ae, r.product_sales / NULLIF(m.product_sales, 0) * 100 AS ps,
           r.song_sale_equivalent / NULLIF(m.song_sale_equivalent, 0) * 100 AS ss,
           r.streaming_equivalent / NULLIF(m.streaming_equivalent, 0) * 100 AS st
    FROM running r LEFT JOIN market m USING (week_ending_date, genre_id, country_code, release_age)
)
SELECT week_ending_date, year, week_num, genre_id, genre_name, genre_level, country_code, release_age, bu_id, label_name,
       CAST(streaming_total AS BIGINT) AS streaming_total, album_equivalent, product_sales, song_sale_equivalent, streaming_equivalent,
       COALESCE(sign(ae) * floor(abs(ae) * 10000 + 0.5) / 10000, 0) AS album_equivalent_share,
       COALESCE(sign(ps) * floor(abs(ps) * 10000 + 0.5) / 10000, 0) AS product_sales_share,
       COALESCE(sign(ss) * floor(abs(ss) * 10000 + 0.5) / 10000, 0) AS song_sale_equivalent_share,
       COALESCE(sign(st) * floor(abs(st) * 10000 + 0.5) / 10000, 0) AS streaming_equivalent_share
FROM ratios
