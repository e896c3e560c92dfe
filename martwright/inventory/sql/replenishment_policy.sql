WITH demand AS (
    SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS units,
        (SELECT coalesce(max(order_date) - min(order_date) + 1, 1)::INTEGER FROM exact_sales) AS horizon_days
    FROM dim_product LEFT JOIN exact_sales USING (sku) GROUP BY sku
)
SELECT *, units / horizon_days AS avg_daily_units, greatest(units * 21 // horizon_days, 5) AS reorder_point,
    greatest(3 * reorder_point, 20) AS order_up_to
FROM demand
