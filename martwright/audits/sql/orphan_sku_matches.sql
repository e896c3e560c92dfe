WITH strays AS (
    SELECT sku, nullif(upper(regexp_replace(sku, '[^A-Za-z0-9]', '', 'g')), '') AS plain, count(*) AS lines,
        sum(line_gross)::DOUBLE AS gross_revenue
    FROM exact_lines ANTI JOIN exact_products USING (sku) GROUP BY ALL
)
SELECT s.sku, lines, gross_revenue, count(p.sku) AS candidates, if(count(p.sku) = 1, min(p.sku), NULL) AS suggested_sku
FROM strays s LEFT JOIN exact_products p ON plain = upper(regexp_replace(p.sku, '[^A-Za-z0-9]', '', 'g'))
GROUP BY s.sku, lines, gross_revenue
