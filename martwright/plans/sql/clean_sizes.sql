-- The number of rows of each clean entity, with the staging view over it.
SELECT * FROM (VALUES
    ('products', 'stg_products', (SELECT count(*) FROM exact_products)),
    ('orders', 'stg_orders', (SELECT count(*) FROM clean_orders)),
    ('order_items', 'stg_order_items', (SELECT count(*) FROM exact_lines)),
    ('inventory_snapshots', 'stg_inventory', (SELECT count(*) FROM clean_inventory))
) AS sizes (entity, staging_view, row_count)
