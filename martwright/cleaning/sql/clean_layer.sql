WITH counts (entity, rows_in, invalid, rows_out) AS (
    SELECT 'products', count(*), count(*) FILTER (NOT valid), (SELECT count(*) FROM exact_products) FROM typed_products
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (NOT valid), (SELECT count(*) FROM clean_orders) FROM typed_orders
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (NOT valid), (SELECT count(*) FROM exact_lines) FROM typed_lines
    UNION ALL
    SELECT 'inventory_snapshots', count(*), count(*) FILTER (NOT valid), (SELECT count(*) FROM clean_inventory)
    FROM typed_snapshots
)
SELECT entity, rows_in, invalid, rows_in - invalid - rows_out AS duplicates, rows_out, rows_in - rows_out AS rejected
FROM counts
