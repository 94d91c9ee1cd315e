SELECT
    sha256(saleid::VARCHAR) || sha256(customerid::VARCHAR) || sha256(productid::VARCHAR)
        || sha256(regionid::VARCHAR) || sha256(saledate::VARCHAR) AS fact_sales_key,
    sha256(saleid::VARCHAR) AS sale_key,
    sha256(customerid::VARCHAR) AS customer_key,
    sha256(productid::VARCHAR) AS product_key,
    sha256(regionid::VARCHAR) AS region_key,
    sha256(saledate::VARCHAR) AS sale_date_key,
    saleid AS sale_id,
    customerid AS customer_id,
    productid AS product_id,
    regionid AS region_id,
    saleamount AS sale_amount,
    saledate AS sale_date,
    last_updated_date
FROM sales_snap2
