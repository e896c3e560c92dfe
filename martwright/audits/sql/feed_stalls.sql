WITH arrivals (entity, feed, day) AS (
    SELECT 'orders', channel, _extracted_at::DATE FROM typed_orders JOIN dim_channel USING (channel)
    UNION ALL SELECT 'order_items', _source, _extracted_at::DATE FROM typed_lines
    UNION ALL SELECT 'inventory_snapshots', _source, _extracted_at::DATE FROM typed_snapshots
), calendar AS (
    SELECT entity, feed, unnest(range(min(day), (SELECT max(day) + 1 FROM arrivals), INTERVAL 1 DAY))::DATE AS day
    FROM arrivals GROUP BY entity, feed
), daily AS (
    SELECT entity, feed, c.day, count(a.day) AS delivered,
        median(nullif(count(a.day), 0)::DOUBLE) OVER (PARTITION BY entity, feed) AS usual
    FROM calendar c LEFT JOIN arrivals a USING (entity, feed, day) GROUP BY entity, feed, c.day
), numbered AS (
    SELECT *, count(*) FILTER (delivered * 5 >= usual) OVER (PARTITION BY entity, feed ORDER BY day) AS good_days
    FROM daily
)
SELECT entity, feed, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
    sum(delivered)::BIGINT AS delivered_rows, sum(usual) AS usual_rows,
    max(day) = (SELECT max(day) FROM arrivals) AS is_open
FROM numbered WHERE delivered * 5 < usual GROUP BY entity, feed, good_days
