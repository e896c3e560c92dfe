WITH stocked AS (
    SELECT sku, snapshot_date AS restocked_date, on_hand_units AS restocked_units FROM stock_counts
    WHERE on_hand_units > 0
), episodes AS (
    SELECT c.sku, min(snapshot_date) AS start_date, max(snapshot_date) AS last_out_date, count(*) AS snapshots,
        restocked_date, restocked_units
    FROM stock_counts c ASOF LEFT JOIN stocked s ON s.sku = c.sku AND snapshot_date < restocked_date
    WHERE on_hand_units <= 0 GROUP BY ALL
)
SELECT *, coalesce(restocked_date - start_date, last_out_date - start_date + 1)::INTEGER AS duration_days FROM episodes
