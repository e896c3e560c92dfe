WITH per_extract AS (
    SELECT * FROM typed_products WHERE valid
    QUALIFY row_number() OVER (PARTITION BY sku, _extracted_at ORDER BY category DESC NULLS LAST,
        product_line DESC NULLS LAST, title DESC NULLS LAST, color DESC NULLS LAST, size DESC NULLS LAST, msrp DESC,
        unit_cost DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM per_extract
    WINDOW w AS (PARTITION BY sku ORDER BY _extracted_at)
    QUALIFY msrp IS DISTINCT FROM lag(msrp) OVER w OR category IS DISTINCT FROM lag(category) OVER w
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER w
)
SELECT sku, (row_number() OVER w)::INTEGER AS version_no, category, msrp::DOUBLE AS msrp,
    unit_cost::DOUBLE AS unit_cost,
    _extracted_at AS valid_from, lead(_extracted_at) OVER w AS valid_to,
    lead(_extracted_at) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY sku ORDER BY _extracted_at)
