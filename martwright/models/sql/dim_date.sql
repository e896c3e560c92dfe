WITH calendar AS (
    SELECT unnest(range(min(order_ts::DATE), max(order_ts::DATE) + 1, INTERVAL 1 DAY))::DATE AS date_day
    FROM clean_orders
)
SELECT date_day, year(date_day) AS year, month(date_day) AS month, day(date_day) AS day,
    dayofweek(date_day) AS day_of_week, left(date_day::VARCHAR, 7) AS year_month
FROM calendar
