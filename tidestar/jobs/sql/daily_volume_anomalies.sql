WITH days AS (
    SELECT unnest(generate_series(min(saledate), max(saledate), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales_snap2
),
counts AS (
    SELECT sale_date, count(saleid) AS n_sales
    FROM days LEFT JOIN sales_snap2 ON saledate = sale_date
    GROUP BY ALL
)
SELECT
    d.sale_date,
    d.n_sales,
    if(count(e.n_sales) = 8, median(e.n_sales), NULL) AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN d.n_sales > 2 * baseline THEN 'high'
        WHEN d.n_sales < baseline / 2 THEN 'low'
        ELSE 'normal'
    END AS status
FROM counts d
LEFT JOIN counts e ON d.sale_date - e.sale_date IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.sale_date, d.n_sales
