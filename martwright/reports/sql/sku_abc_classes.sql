WITH earnings AS (
    SELECT sku, coalesce(sum(line_gross), 0) AS earned FROM dim_product LEFT JOIN exact_sales USING (sku) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER w AS revenue_rank, sum(earned) OVER w AS so_far, sum(earned) OVER () AS overall
    FROM earnings WINDOW w AS (ORDER BY earned DESC, sku)
)
SELECT sku, earned::DOUBLE AS revenue, revenue_rank, so_far::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
    CASE WHEN earned = 0 THEN 'C' WHEN (so_far - earned) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - earned) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
