SELECT grouping(year_month, channel, category)::INTEGER AS total_level, year_month, channel, category,
    count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units, sum(line_gross)::DOUBLE AS gross_revenue,
    sum(channel_fee)::DOUBLE AS marketplace_fees, sum(line_cost)::DOUBLE AS cogs,
    sum(line_net_margin)::DOUBLE AS net_margin
FROM exact_sales GROUP BY CUBE (year_month, channel, category) HAVING count(*) > 0
