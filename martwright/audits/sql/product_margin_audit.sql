SELECT sku, category, msrp, unit_cost, gross_margin,
    CASE WHEN unit_cost IS NULL THEN 'cost_missing' WHEN unit_cost <= 0 THEN 'cost_not_positive'
        WHEN unit_cost >= msrp THEN 'cost_not_below_price' WHEN gross_margin < 0.15 THEN 'margin_low'
        WHEN gross_margin > 0.85 THEN 'margin_high' END AS problem
FROM dim_product WHERE problem IS NOT NULL
