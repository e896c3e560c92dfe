-- Every raw stock snapshot with its values read, and whether it is valid.
WITH numbers AS (
    SELECT *,
        regexp_extract(snapshot_date, '^ *(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)? *$', 1) AS written,
        TRY_CAST(regexp_extract(on_hand_units, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(38, 20))
            AS held,
        TRY_CAST(regexp_extract(reorder_point, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)) *$', 1) AS DECIMAL(38, 20))
            AS point
    FROM raw_inventory_snapshots
), typed AS (
    SELECT CASE WHEN written >= '0001' THEN TRY_CAST(written AS DATE) END AS snapshot_date, trim(sku, ' ') AS sku,
        CASE WHEN abs(held) < 1000000000 THEN TRY_CAST(trunc(held) AS INTEGER) END AS on_hand_units,
        CASE WHEN abs(point) < 1000000000 THEN TRY_CAST(trunc(point) AS INTEGER) END AS reorder_point,
        make_timestamp(epoch_us(_extracted_at)) AS _extracted_at, _source
    FROM numbers
)
SELECT *, snapshot_date IS NOT NULL AND sku IS NOT NULL AS valid FROM typed
