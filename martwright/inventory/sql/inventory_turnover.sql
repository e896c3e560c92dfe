WITH held AS (
    SELECT left(snapshot_date::VARCHAR, 7) AS year_month, sku, p.category,
        avg(greatest(on_hand_units, 0)) * min(unit_cost) AS worth
    FROM stock_counts JOIN dim_product p USING (sku) WHERE unit_cost > 0 GROUP BY ALL
), sold AS (
    SELECT year_month, sku, sum(line_cost) AS cost, sum(line_net_margin) AS margin FROM exact_sales GROUP BY ALL
), totals AS (
    SELECT year_month, category, count(*) AS skus, sum(worth) AS avg_stock_value,
        coalesce(sum(cost), 0)::DOUBLE AS cogs,
        coalesce(sum(margin), 0)::DOUBLE AS net_margin
    FROM held LEFT JOIN sold USING (year_month, sku) GROUP BY ALL
)
SELECT *, cogs / nullif(avg_stock_value, 0) AS turnover, net_margin / nullif(avg_stock_value, 0) AS margin_return
FROM totals
