-- Amounts are in cents until the last step.
WITH monthly AS (
    SELECT date_trunc('month', order_date) AS month, channel, sku, sum(quantity) AS units,
        (sum(line_gross) * 100)::HUGEINT AS cents
    FROM exact_sales GROUP BY ALL
), earlier AS (
    SELECT month + INTERVAL 1 MONTH AS month, channel, sku, units AS old_units, cents AS old_cents FROM monthly
), compared AS (
    SELECT *,
        sign(units - old_units) * ((2 * abs(units - old_units) * old_cents + old_units) // (2 * old_units)) AS volume
    FROM monthly FULL JOIN earlier USING (month, channel, sku)
)
SELECT left(month::VARCHAR, 7) AS year_month, channel,
    coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(cents - old_cents - volume), 0) / 100 AS price_effect,
    coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS gained,
    coalesce(-sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS lost,
    coalesce(sum(cents), 0) / 100 AS gross_revenue
FROM compared WHERE month <= (SELECT max(month) FROM monthly) GROUP BY ALL
