SELECT
    saleid AS sale_id,
    sha256(saleid::VARCHAR) || sha256(customerid::VARCHAR) || sha256(productid::VARCHAR)
        || sha256(regionid::VARCHAR) || sha256(saledate::VARCHAR) AS fact_sales_key
FROM sales_snap2
