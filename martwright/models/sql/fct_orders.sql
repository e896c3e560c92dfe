SELECT * EXCLUDE (year_month, msrp, unit_cost, fee_rate) REPLACE (
    unit_price::DOUBLE AS unit_price, line_gross::DOUBLE AS line_gross, channel_fee::DOUBLE AS channel_fee,
    line_cost::DOUBLE AS line_cost, line_net_margin::DOUBLE AS line_net_margin)
FROM exact_sales
