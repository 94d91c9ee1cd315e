WITH delta AS (
    SELECT *
    FROM customer_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM customer_snap1)
)
SELECT
    sha256(customerid::VARCHAR) AS customer_key,
    customerid AS customer_id,
    customername AS customer_name,
    last_updated_date
FROM delta
