WITH followed AS (
    SELECT h.sku, h.snapshot_date, stockout_risk,
        min(c.snapshot_date - h.snapshot_date) FILTER (c.on_hand_units <= 0) AS days
    FROM sku_velocity_history h JOIN stock_counts c
        ON c.sku = h.sku AND c.snapshot_date > h.snapshot_date AND c.snapshot_date <= h.snapshot_date + 21
    WHERE h.on_hand_units > 0 AND h.snapshot_date + 21 <= (SELECT max(snapshot_date) FROM sku_velocity_history)
    GROUP BY ALL
)
SELECT stockout_risk, count(*) AS cases, count(days) AS stockouts, count(days) / count(*) AS stockout_rate,
    sum(days) / nullif(count(days), 0) AS avg_days_to_stockout
FROM followed GROUP BY ALL
