-- Each two successive counts of a product, with the units sold between them.
WITH spans AS (
    SELECT sku, lag(snapshot_date) OVER w AS opened, snapshot_date AS closed, lag(on_hand_units) OVER w AS opening,
        on_hand_units AS closing
    FROM stock_counts WINDOW w AS (PARTITION BY sku ORDER BY snapshot_date) QUALIFY opened IS NOT NULL
)
SELECT s.*, coalesce(sum(units), 0) AS sold
FROM spans s LEFT JOIN daily_units d ON d.sku = s.sku AND order_date > opened AND order_date <= closed GROUP BY ALL
