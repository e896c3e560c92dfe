SELECT sku, arg_min(opening, closed) AS opening_units, arg_max(closing, closed) AS closing_units,
    sum(sold)::BIGINT AS sold_units,
    sum(greatest(sold + closing - opening, 0))::BIGINT AS received_units,
    sum(greatest(opening - sold - closing, 0))::BIGINT AS missing_units,
    count(*) FILTER (sold + closing < opening) AS missing_intervals
FROM count_intervals GROUP BY ALL
