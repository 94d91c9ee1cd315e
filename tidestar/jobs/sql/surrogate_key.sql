SELECT
    saleid,
    sha256(saleid::VARCHAR) AS sale_key,
    saledate,
    sha256(saledate::VARCHAR) AS sale_date_key
FROM sales_snap2
