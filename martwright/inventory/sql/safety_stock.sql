-- The factor is the 95% quantile of the standard normal distribution.
WITH launches AS (
    SELECT sku, min(day) AS launched
    FROM (SELECT sku, order_date AS day FROM daily_units
        UNION ALL SELECT sku, snapshot_date FROM fct_inventory_snapshot)
    GROUP BY sku
), calendar AS (
    SELECT sku, age, (SELECT max(order_date) FROM daily_units) - age::INTEGER AS order_date
    FROM (SELECT sku, unnest(range(91)) AS age FROM dim_product)
), demand AS (
    SELECT sku, count(*) AS days, sum(coalesce(units, 0)) AS sold, stddev_pop(coalesce(units, 0)) AS daily_deviation
    FROM calendar LEFT JOIN daily_units USING (sku, order_date) LEFT JOIN launches USING (sku)
    WHERE age = 0 OR order_date >= greatest(launched, (SELECT min(order_date) FROM daily_units)) GROUP BY sku
)
SELECT sku, days AS days_on_sale, sold / days AS avg_daily_units, daily_deviation,
    ceil(1.6448536269514715 * daily_deviation * sqrt(21))::BIGINT AS safety_units,
    ((sold * 21 + days - 1) // days)::BIGINT + safety_units AS reorder_point,
    s.reorder_point AS warehouse_reorder_point
FROM demand LEFT JOIN latest_stock s USING (sku)
