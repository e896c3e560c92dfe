-- The unrounded price is kept in ten-thousandths of a dollar.
WITH hashed AS (
    SELECT sku, ('0x' || left(sha256(sku), 8))::BIGINT AS sku_hash, base_msrp, cost_ratio
    FROM dim_product LEFT JOIN catalog_categories USING (category)
), unrounded AS (
    SELECT *, (base_msrp * 100)::BIGINT * (75 + sku_hash % 50) AS fine FROM hashed
), priced AS (
    SELECT *, fine // 10000 + (fine % 10000 > 5000 OR fine % 20000 = 15000)::INTEGER - 0.01 AS price FROM unrounded
)
SELECT sku, sku_hash, (sku_hash % 8)::INTEGER AS color_slot, (sku_hash // 7 % 9)::INTEGER AS size_slot,
    price::DOUBLE AS planned_msrp, round(price * cost_ratio, 2)::DOUBLE AS planned_cost
FROM priced
