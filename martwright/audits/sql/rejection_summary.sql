WITH judged (entity, _source, _extracted_at, reason) AS (
    SELECT 'products', _source, _extracted_at, unnest([
        if(sku IS NULL, 'sku_missing', NULL),
        if(msrp IS NULL, 'msrp_unreadable', NULL),
        if(msrp <= 0, 'msrp_not_positive', NULL)
    ]) FROM typed_products
    UNION ALL
    SELECT 'orders', _source, _extracted_at, unnest([
        if(order_id IS NULL, 'order_id_missing', NULL), if(order_ts IS NULL, 'time_unreadable', NULL)
    ]) FROM typed_orders
    UNION ALL
    SELECT 'order_items', _source, _extracted_at, unnest(split(reasons, ',')) FROM quarantine_order_items
    UNION ALL
    SELECT 'inventory_snapshots', _source, _extracted_at, unnest([
        if(snapshot_date IS NULL, 'date_unreadable', NULL), if(sku IS NULL, 'sku_missing', NULL)
    ]) FROM typed_snapshots
)
SELECT entity, _source, reason, count(*) AS row_count, min(_extracted_at) AS first_extracted_at,
    max(_extracted_at) AS last_extracted_at
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
