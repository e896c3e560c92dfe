-- The units that each product sold on each day.
SELECT sku, order_date, sum(quantity) AS units FROM exact_sales GROUP BY ALL
