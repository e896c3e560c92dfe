WITH covers AS (
    SELECT unnest([7, 14, 21, 28, 42]) AS lead_time_days, category, units_28d,
        CASE WHEN units_28d > 0 THEN coalesce(on_hand_units / (units_28d::DOUBLE / 28), 'infinity'::DOUBLE) END AS cover
    FROM mart_sku_velocity
)
SELECT lead_time_days, category, count(*) FILTER (cover < lead_time_days) AS reorder_now,
    count(*) FILTER (cover >= lead_time_days AND cover < 2 * lead_time_days) AS watch,
    count(*) FILTER (cover >= 2 * lead_time_days) AS healthy, count(*) FILTER (units_28d = 0) AS no_recent_sales,
    coalesce(sum(units_28d) FILTER (cover < lead_time_days), 0)::BIGINT AS units_28d_at_risk
FROM covers GROUP BY ALL
