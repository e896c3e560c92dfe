WITH judged AS (
    SELECT *, on_hand_units <= reorder_point AS low FROM clean_inventory WHERE low IS NOT NULL
), raised AS (
    SELECT * FROM judged QUALIFY low AND (lag(low) OVER (PARTITION BY sku ORDER BY snapshot_date)) IS NOT TRUE
)
SELECT sku, snapshot_date AS alert_date, on_hand_units, reorder_point,
    (SELECT min(j.snapshot_date) FROM judged j WHERE j.sku = r.sku AND j.snapshot_date > r.snapshot_date AND NOT j.low)
        AS cleared_date
FROM raised r
