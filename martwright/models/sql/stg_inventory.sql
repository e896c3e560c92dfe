SELECT * EXCLUDE (_extracted_at, _source) FROM clean_inventory
