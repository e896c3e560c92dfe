SELECT snapshot_date, sku, category, on_hand_units, reorder_point,
    (on_hand_units <= reorder_point) IS TRUE AS below_reorder_point
FROM clean_inventory JOIN exact_products USING (sku)
