-- The last count is handed out to the receipts one by one, newest first.
WITH counts AS (
    SELECT sku, min(snapshot_date) AS first_count, arg_min(on_hand_units, snapshot_date) AS first_units,
        max(snapshot_date) AS last_count, arg_max(on_hand_units, snapshot_date) AS last_units
    FROM fct_inventory_snapshot WHERE on_hand_units IS NOT NULL GROUP BY sku
), arrivals (sku, day, received) AS (
    SELECT sku, closed, greatest(sold + closing - opening, 0) FROM count_intervals
    UNION ALL
    SELECT c.sku, first_count, greatest(first_units + coalesce(units, 0), 0)
    FROM counts c LEFT JOIN daily_units d ON d.sku = c.sku AND order_date = first_count
    WHERE first_count > (SELECT min(first_count) FROM counts)
        AND NOT EXISTS (SELECT 1 FROM daily_units e WHERE e.sku = c.sku AND e.order_date < c.first_count)
), remaining AS (
    SELECT *, (last_count - day) // 28 AS periods,
        least(received, greatest(last_units + received - sum(received) OVER newest_first, 0)) AS held
    FROM counts LEFT JOIN arrivals USING (sku) WHERE last_units > 0
    WINDOW newest_first AS (PARTITION BY sku ORDER BY day DESC)
), aged AS (
    SELECT sku, last_count AS snapshot_date, last_units AS on_hand_units, last_count - first_count >= 56 AS is_long,
        sum(if(periods = 0, held, 0))::BIGINT AS fresh_units, sum(if(periods = 1, held, 0))::BIGINT AS aging_units
    FROM remaining GROUP BY ALL
)
SELECT aged.* EXCLUDE (is_long), if(is_long, on_hand_units - fresh_units - aging_units, 0) AS old_units,
    on_hand_units - fresh_units - aging_units - old_units AS undated_units,
    (old_units::INTEGER * unit_cost)::DOUBLE AS old_stock_value
FROM aged JOIN exact_products USING (sku)
