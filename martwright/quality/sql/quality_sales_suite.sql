SELECT expectation, 'error' AS severity, violations, violations = 0 AS success FROM (VALUES
    ('fct_orders row count >= 1000', (SELECT (count(*) < 1000)::BIGINT FROM exact_sales)),
    ('fct_orders.order_line_key not null', (SELECT count(*) - count(order_line_key) FROM exact_sales)),
    ('fct_orders unique on (order_line_key)',
        (SELECT count(*) FROM (SELECT 1 FROM exact_sales GROUP BY order_line_key HAVING count(*) > 1))),
    ('fct_orders.quantity > 0', (SELECT count(*) FROM exact_sales WHERE (quantity > 0) IS NOT TRUE)),
    ('fct_orders.unit_price > 0', (SELECT count(*) FROM exact_sales WHERE (unit_price > 0) IS NOT TRUE)),
    ('fct_orders.channel in set', (SELECT count(channel) FROM exact_sales ANTI JOIN dim_channel USING (channel))),
    ('fct_orders.sku -> dim_product.sku', (SELECT count(*) FROM exact_sales ANTI JOIN dim_product USING (sku)))
) AS results (expectation, violations)
