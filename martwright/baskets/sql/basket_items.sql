-- Each product once per order, with the number of orders that hold it.
SELECT *, count(*) OVER (PARTITION BY sku) AS popularity FROM (SELECT DISTINCT order_id, sku FROM exact_sales)
