-- The true statistics of every raw source column, against which estimates and control totals are tested.
WITH cells AS (
    SELECT 'products' AS entity, column_name, value
    FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL SELECT 'orders', column_name, value
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL SELECT 'order_items', column_name, value
    FROM raw_order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
    UNION ALL SELECT 'inventory_snapshots', column_name, value
    FROM raw_inventory_snapshots UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]')))
)
SELECT entity, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count, max(length(value))::INTEGER AS max_length,
    coalesce(sum(length(value)), 0)::BIGINT AS total_chars, count(DISTINCT value) AS distinct_values
FROM cells GROUP BY ALL
