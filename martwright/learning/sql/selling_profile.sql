-- The features by which products are clustered.
SELECT sku, ln(sum(quantity)) AS log_units, ln(sum(line_gross)::DOUBLE / sum(quantity)) AS log_price,
    sum(if(channel = 'faire', quantity, 0)) / sum(quantity) AS wholesale_share,
    sum(if(discount_pct > 0, quantity, 0)) / sum(quantity) AS discount_share
FROM exact_sales GROUP BY ALL
