-- One weekly fact row per grain: largest equivalents (NULL last), quantity, load time.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY week_id, owner_bu_id, country_code, market_id, genre_client_domain, genre_id, release_age, service_type, metric_category
                                ORDER BY equivalent_quantity DESC NULLS LAST, quantity DESC, loaded_at DESC) AS rn
    FROM weekly_fact
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
