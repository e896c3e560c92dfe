WITH arrivals AS (
    SELECT order_id, min(_extracted_at)::DATE AS first_day FROM typed_orders WHERE valid GROUP BY ALL
)
SELECT order_ts::DATE AS order_date, channel, count(*) AS orders,
    count(*) FILTER (first_day - order_ts::DATE > 1) AS late_orders
FROM clean_orders JOIN arrivals USING (order_id) GROUP BY ALL
