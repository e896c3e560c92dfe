-- Every raw product row with its values read, and whether it is valid.
WITH numbers AS (
    SELECT *,
        TRY_CAST(regexp_extract(msrp, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(38, 20)) AS price,
        TRY_CAST(regexp_extract(unit_cost, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(38, 20)) AS cost
    FROM raw_products
), typed AS (
    SELECT trim(sku, ' ') AS sku, category, product_line, title, color, size,
        CASE WHEN abs(price) < 1000000000 THEN TRY_CAST(round(price, 2) AS DECIMAL(24, 2)) END AS msrp,
        CASE WHEN abs(cost) < 1000000000 THEN TRY_CAST(round(cost, 2) AS DECIMAL(24, 2)) END AS unit_cost,
        make_timestamp(epoch_us(_extracted_at)) AS _extracted_at, _source
    FROM numbers
)
SELECT *, coalesce(sku IS NOT NULL AND msrp > 0, false) AS valid FROM typed
