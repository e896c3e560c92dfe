SELECT * REPLACE (msrp::DOUBLE AS msrp, unit_cost::DOUBLE AS unit_cost) FROM exact_products
