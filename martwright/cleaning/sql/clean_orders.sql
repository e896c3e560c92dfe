SELECT * EXCLUDE (valid) FROM typed_orders WHERE valid
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at DESC, order_ts DESC, channel DESC NULLS LAST,
    customer_state DESC NULLS LAST, ship_country DESC NULLS LAST, _source DESC) = 1
