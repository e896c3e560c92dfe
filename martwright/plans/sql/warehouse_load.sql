WITH loaded (table_name, _extracted_at) AS (
    SELECT 'products', _extracted_at FROM exact_products
    UNION ALL SELECT 'orders', _extracted_at FROM clean_orders
    UNION ALL SELECT 'order_items', _extracted_at FROM exact_lines
    UNION ALL SELECT 'inventory_snapshots', _extracted_at FROM clean_inventory
    UNION ALL SELECT entity, NULL FROM clean_sizes
)
SELECT table_name, count(_extracted_at) AS row_count, count(DISTINCT _extracted_at) AS extracts,
    min(_extracted_at) AS first_extracted_at, max(_extracted_at) AS last_extracted_at
FROM loaded GROUP BY ALL
