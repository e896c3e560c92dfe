SELECT sku, sum(quantity)::BIGINT AS approx_units, (sum(sum(quantity)) OVER ())::BIGINT AS total_units
FROM typed_lines WHERE valid GROUP BY sku QUALIFY approx_units * 200 >= total_units
