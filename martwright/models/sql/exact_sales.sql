-- The order-line fact with money as decimals, and a few further columns of its dimensions.
SELECT
    md5(concat_ws('|', order_id, sku, quantity, regexp_replace(unit_price::VARCHAR, '(\.\d)0$', '\1')))
        AS order_line_key,
    order_id, order_ts::DATE AS order_date, order_ts, channel, customer_state, sku, category, quantity, unit_price,
    coalesce(discount_pct, 0) AS discount_pct, line_gross, round(line_gross * fee_rate, 2) AS channel_fee,
    quantity * unit_cost AS line_cost, round(line_gross * (1 - fee_rate) - quantity * unit_cost, 2) AS line_net_margin,
    left(order_ts::VARCHAR, 7) AS year_month, msrp, unit_cost, fee_rate
FROM exact_lines JOIN clean_orders USING (order_id) JOIN exact_products USING (sku) JOIN dim_channel USING (channel)
