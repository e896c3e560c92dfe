-- The winning row of each product, with money as decimals.
SELECT * EXCLUDE (valid) FROM typed_products WHERE valid
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY _extracted_at DESC, category DESC NULLS LAST,
    product_line DESC NULLS LAST, title DESC NULLS LAST, color DESC NULLS LAST, size DESC NULLS LAST, msrp DESC,
    unit_cost DESC NULLS LAST, _source DESC) = 1
