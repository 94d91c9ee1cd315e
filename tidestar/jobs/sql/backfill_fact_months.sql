WITH rebuilt AS (
    SELECT * FROM sales_snap2 WHERE saledate BETWEEN '2025-04-01' AND '2025-05-31'
    UNION ALL BY NAME
    SELECT * FROM sales_snap1 WHERE (saledate BETWEEN '2025-04-01' AND '2025-05-31') IS NOT TRUE
)
SELECT
    sha256(saleid::VARCHAR) || sha256(customerid::VARCHAR) || sha256(productid::VARCHAR)
        || sha256(regionid::VARCHAR) || sha256(saledate::VARCHAR) AS fact_sales_key,
    sha256(saleid::VARCHAR) AS sale_key,
    sha256(customerid::VARCHAR) AS customer_key,
    sha256(productid::VARCHAR) AS product_key,
    sha256(regionid::VARCHAR) AS region_key,
    sha256(saledate::VARCHAR) AS sale_date_key,
    saledate AS sale_date,
    saleamount AS sale_amount,
    last_updated_date
FROM rebuilt
