WITH totals AS (
    SELECT c.sku, count(*) FILTER (on_hand_units > 0) AS stocked_days, count(*) FILTER (on_hand_units <= 0) AS out_days,
        coalesce(sum(units) FILTER (on_hand_units > 0), 0)::BIGINT AS stocked_units,
        coalesce(sum(units) FILTER (on_hand_units <= 0), 0)::BIGINT AS out_units
    FROM stock_counts c LEFT JOIN daily_units d ON d.sku = c.sku AND order_date = snapshot_date + 1
    WHERE snapshot_date < (SELECT max(order_date) FROM exact_sales) GROUP BY ALL
)
SELECT totals.*,
    CASE WHEN stocked_days > 0 THEN greatest(stocked_units * out_days - out_units * stocked_days, 0) / stocked_days END
        AS lost_units,
    lost_units * msrp AS lost_list_value
FROM totals JOIN dim_product USING (sku) WHERE out_days > 0
