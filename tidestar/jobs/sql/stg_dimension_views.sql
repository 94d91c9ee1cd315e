WITH snap2 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap2
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap2
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
)
SELECT
    'stg_' || table_name AS model,
    sha256(row_id::VARCHAR) AS member_key,
    row_id AS member_id,
    row_name AS member_name,
    last_updated_date
FROM snap2
