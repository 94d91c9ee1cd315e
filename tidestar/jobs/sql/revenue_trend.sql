WITH days AS (
    SELECT unnest(generate_series(min(saledate), max(saledate), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales_snap2
),
daily AS (
    SELECT region_id, sale_date, coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT regionid AS region_id, unnest((SELECT list(sale_date) FROM days)) AS sale_date
        FROM region_snap
    )
    LEFT JOIN sales_snap2 ON regionid = region_id AND saledate = sale_date
    GROUP BY ALL
)
SELECT
    d.*,
    (sum(d.revenue) OVER (
        PARTITION BY d.region_id ORDER BY d.sale_date RANGE INTERVAL 6 DAY PRECEDING
    ))::DECIMAL(28, 2) AS revenue_7_days,
    (sum(d.revenue) OVER (
        PARTITION BY d.region_id, year(d.sale_date) ORDER BY d.sale_date
    ))::DECIMAL(28, 2) AS revenue_year_to_date,
    e.revenue AS revenue_year_before
FROM daily d
LEFT JOIN daily e ON e.region_id = d.region_id AND e.sale_date = d.sale_date - 364
