WITH snap1 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap1
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap1
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
    UNION ALL BY NAME
    SELECT 'sales' AS table_name, * RENAME (saleid AS row_id)
    FROM sales_snap1
)
SELECT table_name, coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') AS watermark
FROM (SELECT unnest(['customer', 'product', 'region', 'sales']) AS table_name)
LEFT JOIN snap1 USING (table_name)
GROUP BY table_name
