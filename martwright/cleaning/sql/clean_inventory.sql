SELECT * EXCLUDE (valid) FROM typed_snapshots WHERE valid
QUALIFY row_number() OVER (PARTITION BY snapshot_date, sku
    ORDER BY _extracted_at DESC, on_hand_units DESC NULLS LAST, reorder_point DESC NULLS LAST, _source DESC) = 1
