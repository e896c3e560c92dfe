WITH states AS (
    SELECT nullif(customer_state, '') AS state, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
        sum(line_gross)::DOUBLE AS gross_revenue
    FROM exact_sales GROUP BY ALL
), by_category AS (
    SELECT nullif(customer_state, '') AS state, category, sum(line_gross) AS revenue
    FROM exact_sales WHERE category IS NOT NULL GROUP BY ALL
)
SELECT state AS customer_state, orders, units, gross_revenue, gross_revenue / orders AS avg_order_value,
    gross_revenue / (SELECT sum(line_gross)::DOUBLE FROM exact_sales) AS revenue_share,
    (SELECT category FROM by_category c
        WHERE c.state IS NOT DISTINCT FROM s.state ORDER BY revenue DESC, category LIMIT 1)
        AS top_category
FROM states s
