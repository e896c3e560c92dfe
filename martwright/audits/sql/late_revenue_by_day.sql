WITH line_arrivals AS (
    SELECT order_id, sku, quantity, unit_price, min(_extracted_at) AS line_at FROM typed_lines WHERE valid GROUP BY ALL
), header_arrivals AS (
    SELECT order_id, min(_extracted_at) AS header_at FROM typed_orders WHERE valid GROUP BY ALL
), lagged AS (
    SELECT order_date, channel, line_gross, greatest(line_at, header_at)::DATE - order_date AS days
    FROM exact_sales JOIN line_arrivals USING (order_id, sku, quantity, unit_price)
        JOIN header_arrivals USING (order_id)
)
SELECT order_date, channel, count(*) AS lines, sum(line_gross)::DOUBLE AS gross_revenue,
    count(*) FILTER (days > 1) AS late_lines, coalesce(sum(line_gross) FILTER (days > 1), 0)::DOUBLE AS late_revenue,
    max(days)::INTEGER AS max_lag_days
FROM lagged GROUP BY ALL
