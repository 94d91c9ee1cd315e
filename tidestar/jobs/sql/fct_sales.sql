WITH delta AS (
    SELECT *
    FROM sales_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM sales_snap1)
),
merged AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM sales_snap1
    ANTI JOIN delta USING (saleid, customerid, productid, regionid, saledate)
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
FROM merged
