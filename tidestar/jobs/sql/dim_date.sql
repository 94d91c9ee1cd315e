WITH days AS (
    SELECT unnest(generate_series(min(saledate), max(saledate), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sales_snap2
)
SELECT
    sha256(sale_date::VARCHAR) AS sale_date_key,
    sale_date,
    year(sale_date)::INT AS calendar_year,
    quarter(sale_date)::INT AS calendar_quarter,
    month(sale_date)::INT AS calendar_month,
    week(sale_date)::INT AS iso_week,
    isodow(sale_date)::INT AS iso_weekday,
    EXISTS (SELECT 1 FROM sales_snap2 WHERE saledate = sale_date) AS has_sales
FROM days
