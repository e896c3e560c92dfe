SELECT category, round(sum(line_gross))::DOUBLE AS revenue FROM exact_sales GROUP BY ALL
