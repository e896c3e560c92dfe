WITH lengths AS (
    SELECT month::INTEGER AS month_of_year, count(*) AS calendar_days FROM dim_date GROUP BY ALL
), sold (category, month_of_year, quantity) AS (
    SELECT category, month(order_date), quantity FROM exact_sales
    UNION ALL SELECT category, unnest(range(1, 13)), 0 FROM (SELECT DISTINCT category FROM exact_sales)
), monthly AS (
    SELECT category, lengths.month_of_year, calendar_days, sum(quantity)::BIGINT AS units
    FROM lengths JOIN sold USING (month_of_year) GROUP BY ALL
)
SELECT *, units / calendar_days AS units_per_day,
    units_per_day / (sum(units) OVER (PARTITION BY category) / (SELECT count(*) FROM dim_date)) AS seasonal_index
FROM monthly
