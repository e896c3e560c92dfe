-- What a complete refresh stores, without its timings.
WITH stored (stage, dataset, row_count, failed) AS (
    SELECT 'land', 'products', count(*), NULL::BIGINT FROM raw_products
    UNION ALL SELECT 'land', 'orders', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'land', 'order_items', count(*), NULL FROM raw_order_items
    UNION ALL SELECT 'land', 'inventory_snapshots', count(*), NULL FROM raw_inventory_snapshots
    UNION ALL SELECT unnest(['clean', 'load']), entity, row_count, NULL FROM clean_sizes
    UNION ALL SELECT 'model', model, row_count, NULL FROM model_sizes
    UNION ALL SELECT 'gate', 'model_tests', count(*), count(*) FILTER (NOT success) FROM model_tests
    UNION ALL SELECT 'gate', 'quality_gate', count(*), count(*) FILTER (NOT success) FROM gate_results
)
SELECT *, (SELECT bool_and(success) FROM model_tests) AND (SELECT bool_and(passed) FROM gate_results) AS passed
FROM stored
