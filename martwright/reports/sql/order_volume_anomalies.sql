WITH daily AS (
    SELECT date_day, c.channel, count(order_id) AS orders
    FROM channel_calendar c LEFT JOIN clean_orders o ON order_ts::DATE = date_day AND o.channel = c.channel
    GROUP BY ALL
), judged AS (
    SELECT d.date_day, d.channel, d.orders, median(e.orders::DOUBLE) AS baseline, mad(e.orders::DOUBLE) AS deviation
    FROM daily d JOIN daily e ON e.channel = d.channel AND d.date_day - e.date_day BETWEEN 1 AND 28
    GROUP BY ALL HAVING count(*) = 28
)
SELECT *, (orders - baseline) / greatest(deviation, 1) AS score, if(score > 0, 'spike', 'drop') AS direction
FROM judged WHERE abs(score) > 5
