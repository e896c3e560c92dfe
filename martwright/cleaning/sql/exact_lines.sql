-- The winning copy of each order line, with money as decimals.
SELECT order_id, sku, quantity, unit_price, discount_pct, quantity * unit_price AS line_gross, _extracted_at, _source
FROM typed_lines WHERE valid
QUALIFY row_number() OVER (PARTITION BY order_id, sku, quantity, unit_price
    ORDER BY _extracted_at DESC, discount_pct DESC NULLS LAST, _source DESC) = 1
