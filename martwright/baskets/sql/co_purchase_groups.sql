WITH RECURSIVE reachable (sku, other) AS (
    SELECT sku, sku FROM dim_product
    UNION
    SELECT r.sku, p.partner_sku FROM reachable r JOIN partner_counts p ON p.sku = r.other
    WHERE shared_orders * 20 >= popularity AND shared_orders * 20 >= partner_popularity
)
SELECT sku, min(other) AS group_sku, count(*) AS group_size FROM reachable GROUP BY ALL
