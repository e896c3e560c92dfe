WITH totals AS (
    SELECT snapshot_date, s.sku, on_hand_units,
        coalesce(sum(units) FILTER (snapshot_date - order_date < 7), 0)::BIGINT AS units_7d,
        coalesce(sum(units), 0)::BIGINT AS units_28d
    FROM fct_inventory_snapshot s LEFT JOIN daily_units d
        ON d.sku = s.sku AND order_date <= snapshot_date AND order_date > snapshot_date - 28
    GROUP BY ALL
)
SELECT *,
    (sign(on_hand_units) * ((abs(on_hand_units::BIGINT) * 560 + units_28d) // nullif(2 * units_28d, 0)))::DOUBLE / 10
        AS days_of_cover,
    if(units_28d = 0, 'no_recent_sales', CASE
        WHEN on_hand_units / (units_28d::DOUBLE / 28) < 21 THEN 'reorder_now'
        WHEN on_hand_units / (units_28d::DOUBLE / 28) < 42 THEN 'watch'
        ELSE 'healthy' END) AS stockout_risk
FROM totals
