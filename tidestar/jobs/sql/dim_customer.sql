WITH delta AS (
    SELECT *
    FROM customer_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM customer_snap1)
),
merged AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM customer_snap1 ANTI JOIN delta USING (customerid)
)
SELECT
    sha256(customerid::VARCHAR) AS customer_key,
    customerid AS customer_id,
    customername AS customer_name,
    last_updated_date
FROM merged
