-- Each known product's latest-dated snapshot.
SELECT * FROM fct_inventory_snapshot QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sku)
