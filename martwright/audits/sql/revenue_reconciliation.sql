WITH fates (fate, n, quantity, gross) AS (
    SELECT 'invalid', 1, NULL, NULL FROM typed_lines WHERE NOT valid
    UNION ALL
    SELECT 'duplicate', 1, quantity, quantity * unit_price FROM typed_lines WHERE valid
    QUALIFY row_number() OVER (PARTITION BY order_id, sku, quantity, unit_price) > 1
    UNION ALL
    SELECT CASE WHEN no_order THEN 'no_order' WHEN no_product THEN 'no_product' WHEN no_channel THEN 'no_channel'
        ELSE 'in_fact' END, 1, quantity, line_gross FROM line_gaps
    UNION ALL SELECT unnest(['duplicate', 'no_order', 'no_product', 'no_channel', 'in_fact']), 0, 0, 0
    UNION ALL SELECT 'invalid', 0, NULL, NULL
)
SELECT fate, sum(n)::BIGINT AS row_count, sum(quantity)::BIGINT AS units, sum(gross)::DOUBLE AS gross_revenue
FROM fates GROUP BY ALL
