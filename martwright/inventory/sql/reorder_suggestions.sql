SELECT sku, snapshot_date, on_hand_units, p.reorder_point, order_up_to, order_up_to - on_hand_units AS order_units,
    (order_units::DECIMAL(14, 0) * unit_cost)::DOUBLE AS order_cost
FROM replenishment_policy p JOIN latest_stock USING (sku) JOIN exact_products USING (sku)
WHERE on_hand_units <= p.reorder_point
