SELECT _extracted_at, _source, count(*) AS row_count, count(*) - count(sku) AS null_sku,
    count(*) FILTER ((quantity > 0) IS NOT TRUE) AS bad_quantity,
    count(*) FILTER ((unit_price > 0) IS NOT TRUE) AS bad_price,
    count(*) FILTER (NOT valid) AS invalid, invalid / row_count AS invalid_share, invalid * 20 <= row_count AS passed
FROM typed_lines GROUP BY _extracted_at, _source
