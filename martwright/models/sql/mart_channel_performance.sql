WITH cents AS (
    SELECT channel, (sum(line_net_margin) * 100)::HUGEINT AS kept, (sum(line_gross) * 100)::HUGEINT AS taken
    FROM exact_sales GROUP BY ALL
)
SELECT channel, orders, units, gross_revenue, marketplace_fees, cogs, net_margin,
    (sign(kept) * ((abs(kept) * 2000 + taken) // (2 * taken)))::DOUBLE / 10 AS net_margin_pct
FROM margin_subtotals JOIN cents USING (channel)
WHERE total_level = 5
