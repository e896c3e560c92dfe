SELECT channel,
    CASE WHEN discount_pct NOT BETWEEN 0 AND 1 THEN 'invalid' WHEN discount_pct > 0.25 THEN 'high'
        WHEN discount_pct > 0.10 THEN 'mid' WHEN discount_pct > 0 THEN 'low' ELSE 'none' END AS band,
    count(*) AS lines, sum(quantity)::BIGINT AS units, sum(line_gross)::DOUBLE AS gross_revenue,
    sum(quantity * msrp)::DOUBLE AS list_value,
    sum(line_gross)::DOUBLE / sum(quantity * msrp)::DOUBLE AS price_realization,
    sum(line_net_margin)::DOUBLE AS net_margin, count(*) FILTER (line_net_margin < 0) AS loss_lines
FROM exact_sales GROUP BY ALL
