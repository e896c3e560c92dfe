SELECT sku, v.category, on_hand_units,
    (SELECT max(order_date) FROM daily_units d WHERE d.sku = v.sku) AS last_sale_date,
    (SELECT (max(order_date) - max(order_date) FILTER (d.sku = v.sku))::INTEGER FROM daily_units d) AS idle_days,
    (on_hand_units * unit_cost)::DOUBLE AS stock_value
FROM mart_sku_velocity v JOIN exact_products USING (sku)
WHERE stockout_risk = 'no_recent_sales' AND on_hand_units > 0
