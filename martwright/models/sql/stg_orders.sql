SELECT * EXCLUDE (_extracted_at, _source), order_ts::DATE AS order_date FROM clean_orders
