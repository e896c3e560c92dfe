SELECT *, violations = 0 AS success FROM (VALUES
    ('dim_product row count >= 100', 'error', (SELECT (count(*) < 100)::BIGINT FROM dim_product)),
    ('dim_product.sku not null', 'error', (SELECT count(*) - count(sku) FROM dim_product)),
    ('dim_product unique on (sku)', 'error',
        (SELECT count(*) FROM (SELECT 1 FROM dim_product GROUP BY sku HAVING count(*) > 1))),
    ('dim_product.msrp > 0', 'error', (SELECT count(*) FROM dim_product WHERE (msrp > 0) IS NOT TRUE)),
    ('dim_product.unit_cost > 0', 'error', (SELECT count(*) FROM dim_product WHERE (unit_cost > 0) IS NOT TRUE)),
    ('dim_product.category in set', 'error',
        (SELECT count(category) FROM dim_product ANTI JOIN catalog_categories USING (category))),
    ('dim_product.gross_margin in [0.2, 0.8]', 'warn',
        (SELECT count(*) FROM dim_product WHERE gross_margin NOT BETWEEN 0.2 AND 0.8))
) AS results (expectation, severity, violations)
