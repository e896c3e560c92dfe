SELECT expectation, 'error' AS severity, violations, violations = 0 AS success FROM (VALUES
    ('dim_product row count >= 1', (SELECT (count(*) = 0)::BIGINT FROM dim_product)),
    ('fct_orders row count >= 1', (SELECT (count(*) = 0)::BIGINT FROM exact_sales)),
    ('mart_sku_velocity row count >= 1', (SELECT (count(*) = 0)::BIGINT FROM mart_sku_velocity)),
    ('mart_channel_performance row count >= 1', (SELECT (count(*) = 0)::BIGINT FROM mart_channel_performance)),
    ('fct_orders.sku -> mart_sku_velocity.sku',
        (SELECT count(*) FROM exact_sales ANTI JOIN mart_sku_velocity USING (sku))),
    ('fct_orders.order_date -> dim_date.date_day',
        (SELECT count(*) FROM exact_sales ANTI JOIN dim_date ON date_day = order_date)),
    ('lines_without_units', (SELECT count(*) FROM exact_sales WHERE quantity <= 0)),
    ('velocity_units_off',
        (SELECT count(*) FROM mart_sku_velocity m
        WHERE units_lifetime <> (SELECT coalesce(sum(quantity), 0) FROM exact_sales s WHERE s.sku = m.sku))),
    ('velocity_margin_off',
        (SELECT count(*) FROM mart_sku_velocity m WHERE net_margin_lifetime
            <> (SELECT coalesce(sum(line_net_margin), 0)::DOUBLE FROM exact_sales s WHERE s.sku = m.sku))),
    ('channel_revenue_off',
        (SELECT count(*) FROM mart_channel_performance m
        WHERE gross_revenue <> (SELECT sum(line_gross)::DOUBLE FROM exact_sales s WHERE s.channel = m.channel)))
) AS results (expectation, violations)
