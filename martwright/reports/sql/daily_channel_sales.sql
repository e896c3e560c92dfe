WITH daily AS (
    SELECT date_day, c.channel, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(line_gross), 0) AS revenue, coalesce(sum(line_net_margin), 0)::DOUBLE AS net_margin
    FROM channel_calendar c LEFT JOIN exact_sales s ON order_date = date_day AND s.channel = c.channel
    GROUP BY ALL
)
SELECT date_day, channel, orders, units, revenue::DOUBLE AS gross_revenue, net_margin,
    (sum(revenue) OVER (PARTITION BY channel ORDER BY date_day ROWS 6 PRECEDING))::DOUBLE AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY channel ORDER BY date_day ROWS 27 PRECEDING))::DOUBLE AS revenue_28d
FROM daily
