WITH purchases AS (
    SELECT *, greatest(on_hand_units, 0) / nullif(avg_daily_units, 0) AS days_left
    FROM reorder_suggestions JOIN replenishment_policy USING (sku, reorder_point, order_up_to)
)
SELECT row_number() OVER w AS priority, sku, days_left, order_units, order_cost,
    (sum(coalesce(order_cost, 0)::DECIMAL(38, 2)) OVER w)::DOUBLE AS running_cost
FROM purchases WINDOW w AS (ORDER BY days_left NULLS LAST, units DESC, sku)
