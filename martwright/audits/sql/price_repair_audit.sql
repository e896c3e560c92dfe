SELECT regexp_replace(arrived.unit_price, '[0-9]+', '9', 'g') AS shape,
    CASE WHEN unit_price IS NULL OR unit_price = 0 THEN 'rejected'
        WHEN contains(arrived.unit_price, '-') OR contains(arrived.unit_price, '(') THEN 'sign_lost'
        WHEN regexp_full_match(arrived.unit_price, '[0-9.]*') THEN 'plain' ELSE 'repaired' END AS outcome,
    count(*) AS row_count, min(unit_price)::DOUBLE AS min_price, max(unit_price)::DOUBLE AS max_price
FROM typed_lines GROUP BY ALL
