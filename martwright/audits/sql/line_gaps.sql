-- Every clean line with what it lacks to enter the fact.
SELECT order_id, sku, quantity, unit_price, line_gross, o.order_ts IS NULL AS no_order, p.msrp IS NULL AS no_product,
    o.order_ts IS NOT NULL AND fee_rate IS NULL AS no_channel
FROM exact_lines LEFT JOIN clean_orders o USING (order_id) LEFT JOIN exact_products p USING (sku)
    LEFT JOIN dim_channel USING (channel)
