-- The margin is rounded in whole cents, so that a half is exactly a half.
WITH cents AS (
    SELECT *, ((msrp - unit_cost) * 100)::HUGEINT AS earned, (msrp * 100)::HUGEINT AS price FROM exact_products
)
SELECT sku, category, product_line, title, color, size, msrp::DOUBLE AS msrp, unit_cost::DOUBLE AS unit_cost,
    (sign(earned) * ((abs(earned) * 20000 + price) // (2 * price)))::DOUBLE / 10000 AS gross_margin
FROM cents
