-- The content of the quality report, without the time at which it was made.
WITH results AS (
    SELECT 'catalog' AS suite, * FROM quality_catalog_suite
    UNION ALL SELECT 'sales', * FROM quality_sales_suite
    UNION ALL SELECT 'inventory', * FROM quality_inventory_suite
)
SELECT *, count(*) OVER () AS total, count(*) FILTER (NOT success) OVER () AS failed,
    bool_and(success OR severity = 'warn') OVER () AS passed
FROM results
