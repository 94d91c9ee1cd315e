SELECT
    sha256(customerid::VARCHAR) AS customer_key,
    customerid AS customer_id,
    customername AS customer_name,
    last_updated_date
FROM customer_snap2
