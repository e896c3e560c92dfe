SELECT * EXCLUDE (_extracted_at, _source) REPLACE (coalesce(discount_pct, 0) AS discount_pct) FROM clean_order_items
