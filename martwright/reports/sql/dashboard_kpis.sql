SELECT (SELECT count(*) FROM dim_product) AS skus, count(DISTINCT order_id) AS orders,
    round(sum(line_gross))::DOUBLE AS gross_rev, round(sum(line_net_margin))::DOUBLE AS net_margin,
    (SELECT count(*) FILTER (stockout_risk = 'reorder_now') FROM mart_sku_velocity) AS reorder_now
FROM exact_sales
