WITH records (entity, record_key, labels, cells) AS (
    SELECT 'products', sku, ['category', 'product_line', 'title', 'color', 'size', 'msrp', 'unit_cost'],
        [category, product_line, title, color, size, msrp::VARCHAR, unit_cost::VARCHAR]
    FROM typed_products WHERE valid
    UNION ALL
    SELECT 'orders', order_id, ['order_ts', 'channel', 'customer_state', 'ship_country'],
        [order_ts::VARCHAR, channel, customer_state, ship_country]
    FROM typed_orders WHERE valid
    UNION ALL
    SELECT 'inventory_snapshots', snapshot_date || '|' || sku, ['on_hand_units', 'reorder_point'],
        [on_hand_units::VARCHAR, reorder_point::VARCHAR]
    FROM typed_snapshots WHERE valid
), conflicts AS (
    SELECT entity, record_key, count(*) AS copies, count(DISTINCT cells) AS versions FROM records GROUP BY ALL
    HAVING versions > 1
), differing AS (
    SELECT entity, record_key, copies, versions, label
    FROM (SELECT conflicts.*, unnest(labels) AS label, unnest(cells) AS cell
        FROM records JOIN conflicts USING (entity, record_key))
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT entity, record_key, copies, versions, string_agg(label, ',' ORDER BY label) AS differing_columns FROM differing
GROUP BY ALL
