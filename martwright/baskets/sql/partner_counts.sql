-- Every ordered pair of products with at least three orders in common, by brute force.
SELECT a.sku, b.sku AS partner_sku, a.popularity, b.popularity AS partner_popularity, count(*) AS shared_orders
FROM basket_items a JOIN basket_items b ON a.order_id = b.order_id AND a.sku <> b.sku
GROUP BY ALL HAVING count(*) >= 3
