SELECT sku, (row_number() OVER (PARTITION BY sku ORDER BY shared_orders DESC, partner_sku))::INTEGER AS partner_rank,
    partner_sku, shared_orders, shared_orders / popularity AS confidence,
    confidence / (partner_popularity / (SELECT count(DISTINCT order_id) FROM basket_items)) AS lift
FROM partner_counts QUALIFY partner_rank <= 5
