SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_gross::DOUBLE AS line_gross) FROM exact_lines
