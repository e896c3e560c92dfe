WITH twos AS (
    SELECT a.order_id, [a.sku, b.sku] AS skus
    FROM basket_items a JOIN basket_items b ON b.order_id = a.order_id AND b.sku > a.sku
    QUALIFY count(*) OVER (PARTITION BY a.sku, b.sku) >= 10
), threes AS (
    SELECT a.order_id, a.skus || [b.sku] AS skus
    FROM twos a JOIN basket_items b ON b.order_id = a.order_id AND b.sku > a.skus[2]
    QUALIFY count(*) OVER (PARTITION BY a.skus, b.sku) >= 10
), fours AS (
    SELECT a.order_id, a.skus || [b.sku] AS skus
    FROM threes a JOIN basket_items b ON b.order_id = a.order_id AND b.sku > a.skus[3]
    QUALIFY count(*) OVER (PARTITION BY a.skus, b.sku) >= 10
)
SELECT skus[1] AS sku_1, skus[2] AS sku_2, skus[3] AS sku_3, skus[4] AS sku_4, len(skus)::INTEGER AS bundle_size,
    count(*) AS orders, count(*) / (SELECT count(DISTINCT order_id) FROM basket_items) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours) GROUP BY skus
