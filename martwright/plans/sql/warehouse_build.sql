SELECT model, 'table' AS materialization, row_count, count(*) AS tests, count(*) FILTER (NOT success) AS tests_failed
FROM model_sizes JOIN model_tests USING (model) GROUP BY ALL
UNION ALL
SELECT staging_view, 'view', row_count, 0, 0 FROM clean_sizes
