SELECT
    sha256(productid::VARCHAR) AS product_key,
    productid AS product_id,
    productname AS product_name,
    last_updated_date
FROM product_snap2
