SELECT expectation, 'error' AS severity, violations, violations = 0 AS success FROM (VALUES
    ('fct_inventory_snapshot.snapshot_date not null',
        (SELECT count(*) - count(snapshot_date) FROM fct_inventory_snapshot)),
    ('fct_inventory_snapshot.on_hand_units in [0, 100000]',
        (SELECT count(*) FROM fct_inventory_snapshot WHERE on_hand_units NOT BETWEEN 0 AND 100000)),
    ('fct_inventory_snapshot.sku -> dim_product.sku',
        (SELECT count(*) FROM fct_inventory_snapshot ANTI JOIN dim_product USING (sku)))
) AS results (expectation, violations)
