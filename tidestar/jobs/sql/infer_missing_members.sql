WITH snap2 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap2
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap2
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
),
used AS (
    SELECT
        unnest(['customer', 'product', 'region']) AS table_name,
        unnest([customerid, productid, regionid]) AS row_id,
        saleamount,
        saledate
    FROM sales_snap2
)
SELECT
    table_name AS dimension,
    sha256(row_id::VARCHAR) AS member_key,
    row_id AS member_id,
    row_name AS member_name,
    last_updated_date,
    snap2.row_id IS NULL AS inferred
FROM snap2
FULL JOIN (SELECT DISTINCT table_name, row_id FROM used WHERE row_id IS NOT NULL)
    USING (table_name, row_id)
