-- The streamed clean lines, without the discount, which may come from any copy of a line.
SELECT order_id, sku, quantity, unit_price, line_gross FROM clean_order_items
