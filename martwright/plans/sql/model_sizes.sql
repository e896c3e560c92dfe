-- The number of rows of each stored model.
SELECT * FROM (VALUES
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('dim_channel', (SELECT count(*) FROM dim_channel)),
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('fct_orders', (SELECT count(*) FROM exact_sales)),
    ('fct_inventory_snapshot', (SELECT count(*) FROM fct_inventory_snapshot)),
    ('mart_sku_velocity', (SELECT count(*) FROM mart_sku_velocity)),
    ('mart_channel_performance', (SELECT count(*) FROM mart_channel_performance))
) AS sizes (model, row_count)
