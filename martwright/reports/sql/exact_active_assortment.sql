-- The true number of products sold in each trailing window, against which the estimates are tested.
WITH grid AS (
    SELECT * FROM channel_calendar UNION ALL SELECT date_day, 'all' FROM dim_date
), windows AS (
    SELECT date_day, unnest([channel, 'all']) AS channel, sku
    FROM (SELECT order_date + unnest(range(28))::INTEGER AS date_day, channel, sku FROM exact_sales)
)
SELECT date_day, channel, count(sku) AS lines_28d, count(DISTINCT sku) AS skus_28d
FROM grid LEFT JOIN windows USING (date_day, channel) GROUP BY ALL
