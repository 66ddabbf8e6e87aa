-- Recordings with at least one percent of all US streams.
WITH s AS (
    SELECT item_id, SUM(quantity) AS streams FROM daily_fact
    WHERE item_type = 'MR' AND metric_category = 'Streams' AND country_code = 'US' GROUP BY item_id
)
SELECT item_id, CAST(streams AS BIGINT) AS streams FROM s
WHERE CAST(streams AS DOUBLE) >= CAST((SELECT SUM(streams) FROM s) AS DOUBLE) * 0.01
