SELECT file_id, folder_id, file_name, make_timestamp(epoch_us(dropped_at)) AS dropped_at,
    first_value(file_id) OVER (PARTITION BY file_name, content ORDER BY f.dropped_at, file_id) AS original_file_id,
    count(*) OVER (PARTITION BY file_name, content) AS copies
FROM export_files f
WHERE file_name IN ('products.csv', 'orders.csv', 'order_items.csv', 'inventory_snapshots.csv')
QUALIFY file_id <> original_file_id
