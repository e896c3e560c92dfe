-- The results of the custom suite, without the wording of its rules.
SELECT *, violations = 0 AS success FROM (VALUES
    ('state_missing', 'warn', (SELECT count(*) FROM clean_orders WHERE customer_state IS NULL OR customer_state = '')),
    ('order_without_lines', 'warn', (SELECT count(*) FROM clean_orders ANTI JOIN exact_lines USING (order_id))),
    ('unknown_channel', 'error', (SELECT count(*) FROM clean_orders ANTI JOIN dim_channel USING (channel))),
    ('selling_without_stock_count', 'warn',
        (SELECT count(*) FROM mart_sku_velocity WHERE units_28d > 0 AND on_hand_units IS NULL)),
    ('stock_of_unknown_sku', 'error', (SELECT count(*) FROM clean_inventory ANTI JOIN exact_products USING (sku)))
) AS results (expectation, severity, violations)
