WITH listings AS (
    SELECT sku, channel, sum(quantity)::BIGINT AS units, sum(line_net_margin)::DOUBLE AS net_margin,
        sum(line_gross)::DOUBLE / sum(quantity) AS avg_price,
        unit_cost::DOUBLE / (1 - fee_rate)::DOUBLE AS break_even_price
    FROM exact_sales WHERE line_net_margin IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT b.channel FROM listings b WHERE b.sku = l.sku AND b.net_margin > 0
    ORDER BY b.net_margin DESC, b.channel LIMIT 1) AS best_channel
FROM listings l WHERE net_margin < 0
