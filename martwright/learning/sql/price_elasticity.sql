WITH weekly AS (
    SELECT category, sku, date_trunc('week', order_date) AS monday, ln(sum(quantity)) AS y,
        median((unit_price * 100)::BIGINT) AS cents
    FROM exact_sales WHERE channel <> 'faire' GROUP BY ALL
), centred AS (
    SELECT category, sku, ln(cents) - avg(ln(cents)) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM weekly WINDOW w AS (PARTITION BY sku) QUALIFY min(cents) OVER w < max(cents) OVER w
)
SELECT category, count(DISTINCT sku) AS skus, count(*) AS observations, sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred GROUP BY ALL
