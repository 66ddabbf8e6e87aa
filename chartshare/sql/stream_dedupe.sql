-- Every distinct daily fact row once.
SELECT DISTINCT item_type, item_id, country_code, report_date, metric_category, quantity, equivalent_quantity, loaded_at
FROM daily_fact
