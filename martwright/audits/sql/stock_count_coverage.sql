WITH spans AS (
    SELECT sku, min(snapshot_date) AS first_count, max(snapshot_date) AS last_count,
        count(snapshot_date) AS counted_days, last_count - first_count + 1 - counted_days AS missed_days
    FROM dim_product LEFT JOIN stock_counts USING (sku) GROUP BY sku
), aged AS (
    SELECT *, (max(last_count) OVER () - last_count)::INTEGER AS silent_days FROM spans
)
SELECT sku, if(counted_days = 0, 'never_counted', if(silent_days <= 7, 'current', 'stale')) AS status, * EXCLUDE (sku)
FROM aged
