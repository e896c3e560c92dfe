WITH monthly AS (
    SELECT year_month, year(order_date) * 12 + month(order_date) AS month_no, channel, sku,
        sum(quantity)::BIGINT AS units, sum(line_gross) AS revenue
    FROM exact_sales GROUP BY ALL
), ranked AS (
    SELECT *, units / sum(units) OVER (PARTITION BY month_no, channel) AS unit_share,
        (row_number() OVER (PARTITION BY month_no, channel ORDER BY units DESC, revenue DESC, sku))::INTEGER
            AS sales_rank
    FROM monthly
)
SELECT r.year_month, r.channel, r.sales_rank, r.sku, r.units, r.revenue::DOUBLE AS gross_revenue, r.unit_share,
    p.sales_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.month_no = r.month_no - 1 AND p.channel = r.channel AND p.sku = r.sku
WHERE r.sales_rank <= 10
