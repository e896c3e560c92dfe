SELECT sku, snapshot_date, on_hand_units, reorder_point, (on_hand_units <= reorder_point) IS TRUE AS below_reorder_point
FROM clean_inventory QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku)
