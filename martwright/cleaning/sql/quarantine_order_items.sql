SELECT order_id, arrived.sku AS sku, arrived.quantity AS quantity, arrived.unit_price AS unit_price,
    arrived.discount_pct AS discount_pct, _extracted_at, _source,
    concat_ws(',',
        CASE WHEN t.sku IS NULL THEN 'sku_missing' END,
        CASE WHEN t.quantity IS NULL THEN 'quantity_unreadable' WHEN t.quantity <= 0 THEN 'quantity_not_positive' END,
        CASE WHEN t.unit_price IS NULL THEN 'price_unreadable' WHEN t.unit_price = 0 THEN 'price_not_positive' END
    ) AS reasons
FROM typed_lines t WHERE NOT valid
