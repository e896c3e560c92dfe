SELECT * EXCLUDE (msrp, units_lifetime, net_margin_lifetime, reorder_point)
FROM mart_sku_velocity WHERE stockout_risk IN ('reorder_now', 'watch')
