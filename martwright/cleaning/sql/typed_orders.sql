-- Every raw order header with its values read, and whether it is valid.
WITH parts AS (
    SELECT *, regexp_extract(
        order_ts,
        '^ *(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'offset_h', 'offset_m']) AS t
    FROM raw_orders
), clock AS (
    SELECT *,
        ('0' || t.h)::BIGINT * 3600 + ('0' || t.m)::BIGINT * 60 + ('0' || t.s)::BIGINT AS seconds,
        (('0' || t.offset_h)::BIGINT * 3600 + ('0' || t.offset_m)::BIGINT * 60) * if(t.sign = '-', -1, 1) AS ahead
    FROM parts
), typed AS (
    SELECT order_id,
        CASE WHEN abs(ahead) <= 18 * 3600 AND t.day >= '0001' THEN TRY_CAST(t.day AS TIMESTAMP)
            + to_microseconds((seconds - ahead) * 1000000 + rpad(t.fraction, 6, '0')::BIGINT) END AS order_ts,
        lower(trim(channel, ' ')) AS channel, trim(customer_state, ' ') AS customer_state, ship_country,
        make_timestamp(epoch_us(_extracted_at)) AS _extracted_at, _source
    FROM clock
)
SELECT *, order_id IS NOT NULL AND order_ts IS NOT NULL AS valid FROM typed
