-- Every raw order line with its values read, the row as it arrived, and whether it is valid.
WITH numbers AS (
    SELECT *,
        TRY_CAST(regexp_extract(quantity, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(38, 20)) AS units,
        TRY_CAST(regexp_extract(regexp_replace(unit_price, '[^0-9.]', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$', 1)
            AS DECIMAL(38, 20)) AS price,
        TRY_CAST(regexp_extract(discount_pct, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DOUBLE) AS discount
    FROM raw_order_items
), typed AS (
    SELECT order_id, trim(sku, ' ') AS sku,
        CASE WHEN abs(units) < 1000000000 THEN TRY_CAST(trunc(units) AS INTEGER) END AS quantity,
        CASE WHEN price < 1000000000 THEN TRY_CAST(round(price, 2) AS DECIMAL(24, 2)) END AS unit_price,
        CASE WHEN abs(discount) < 1000000000 THEN discount END AS discount_pct,
        make_timestamp(epoch_us(_extracted_at)) AS _extracted_at, _source,
        {'sku': n.sku, 'quantity': n.quantity, 'unit_price': n.unit_price, 'discount_pct': n.discount_pct} AS arrived
    FROM numbers n
)
SELECT *, coalesce(sku IS NOT NULL AND quantity > 0 AND unit_price > 0, false) AS valid FROM typed
