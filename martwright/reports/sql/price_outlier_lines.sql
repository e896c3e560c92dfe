WITH medians AS (
    SELECT sku, channel, median((unit_price * 100)::BIGINT) AS cents FROM exact_sales GROUP BY ALL HAVING count(*) >= 5
)
SELECT order_line_key, order_id, sku, channel, unit_price::DOUBLE AS unit_price, cents / 100 AS median_price,
    (unit_price * 100)::BIGINT / cents AS price_ratio
FROM exact_sales JOIN medians USING (sku, channel)
WHERE (unit_price * 100)::BIGINT > 3 * cents OR (unit_price * 300)::BIGINT < cents
