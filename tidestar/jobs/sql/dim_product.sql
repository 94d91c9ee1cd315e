WITH delta AS (
    SELECT *
    FROM product_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM product_snap1)
),
merged AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM product_snap1 ANTI JOIN delta USING (productid)
)
SELECT
    sha256(productid::VARCHAR) AS product_key,
    productid AS product_id,
    productname AS product_name,
    last_updated_date
FROM merged
