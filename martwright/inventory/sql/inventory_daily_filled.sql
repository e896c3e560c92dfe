WITH calendar AS (
    SELECT sku, unnest(range(min(snapshot_date), (SELECT max(snapshot_date) + 1 FROM fct_inventory_snapshot),
        INTERVAL 1 DAY))::DATE AS stock_date
    FROM stock_counts GROUP BY sku
)
SELECT d.sku, stock_date, on_hand_units, reorder_point, below_reorder_point,
    (stock_date - snapshot_date)::INTEGER AS age_days
FROM calendar d ASOF JOIN stock_counts c ON c.sku = d.sku AND stock_date >= snapshot_date
