WITH aged AS (
    SELECT sku, quantity, line_net_margin, max(order_date) OVER () - order_date AS age FROM exact_sales
), totals AS (
    SELECT sku, category, title, msrp,
        coalesce(sum(quantity) FILTER (age < 7), 0)::BIGINT AS units_7d,
        coalesce(sum(quantity) FILTER (age < 28), 0)::BIGINT AS units_28d,
        coalesce(sum(quantity), 0)::BIGINT AS units_lifetime,
        coalesce(sum(line_net_margin), 0)::DOUBLE AS net_margin_lifetime
    FROM dim_product LEFT JOIN aged USING (sku)
    GROUP BY ALL
)
SELECT totals.*, ((units_28d * 2000 + 28) // 56)::DOUBLE / 1000 AS avg_daily_velocity_28d, on_hand_units, reorder_point,
    (sign(on_hand_units) * ((abs(on_hand_units::BIGINT) * 560 + units_28d) // nullif(2 * units_28d, 0)))::DOUBLE / 10
        AS days_of_cover,
    if(units_28d = 0, 'no_recent_sales', CASE
        WHEN on_hand_units / (units_28d::DOUBLE / 28) < 21 THEN 'reorder_now'
        WHEN on_hand_units / (units_28d::DOUBLE / 28) < 42 THEN 'watch'
        ELSE 'healthy' END) AS stockout_risk
FROM totals LEFT JOIN latest_stock USING (sku)
