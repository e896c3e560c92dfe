SELECT channel, fee_rate::DOUBLE AS fee_rate, channel_type, fee_rate IS NOT NULL AS known, count(order_id) AS orders
FROM dim_channel FULL JOIN clean_orders USING (channel)
GROUP BY ALL
