SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_gross::DOUBLE AS line_gross)
FROM line_gaps WHERE no_order OR no_product OR no_channel
