WITH restated AS (
    SELECT s.*, quantity * h.unit_cost::DECIMAL(24, 2) AS cost_then, line_cost + cost_then IS NOT NULL AS costed
    FROM exact_sales s JOIN product_history h
        ON h.sku = s.sku AND (version_no = 1 OR valid_from <= order_ts) AND (is_current OR order_ts < valid_to)
)
SELECT year_month, category, count(*) AS lines, count(*) FILTER (costed) AS costed_lines,
    sum(if(costed, line_cost, 0))::DOUBLE AS current_cogs, sum(if(costed, cost_then, 0))::DOUBLE AS historical_cogs,
    sum(if(costed, line_net_margin, 0))::DOUBLE AS current_margin,
    sum(if(costed, line_net_margin + line_cost - cost_then, 0))::DOUBLE AS historical_margin
FROM restated GROUP BY ALL
