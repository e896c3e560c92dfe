SELECT *, violations = 0 AS success FROM (VALUES
    ('lines row count >= 1000', 'error', (SELECT (count(*) < 1000)::BIGINT FROM typed_lines)),
    ('lines.order_id not null', 'error', (SELECT count(*) - count(order_id) FROM typed_lines)),
    ('lines.sku not null', 'error', (SELECT count(*) - count(sku) FROM typed_lines)),
    ('lines unique on (order_id, sku, quantity, unit_price)', 'error',
        (SELECT count(*)
            FROM (SELECT 1 FROM typed_lines GROUP BY order_id, sku, quantity, unit_price HAVING count(*) > 1))),
    ('lines.quantity > 0', 'error', (SELECT count(*) FROM typed_lines WHERE (quantity > 0) IS NOT TRUE)),
    ('lines.unit_price > 0', 'error', (SELECT count(*) FROM typed_lines WHERE (unit_price > 0) IS NOT TRUE)),
    ('lines._source in set', 'error', (SELECT count(*) FROM typed_lines WHERE _source NOT IN ('csv', 'api'))),
    ('lines.discount_pct in [0, 1]', 'warn', (SELECT count(*) FROM typed_lines WHERE discount_pct NOT BETWEEN 0 AND 1)),
    ('lines.sku -> clean_products.sku', 'error',
        (SELECT count(*) FROM typed_lines ANTI JOIN exact_products USING (sku))),
    ('lines.order_id -> clean_orders.order_id', 'error',
        (SELECT count(*) FROM typed_lines ANTI JOIN clean_orders USING (order_id)))
) AS results (expectation, severity, violations)
