WITH snap2 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap2
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap2
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
    UNION ALL BY NAME
    SELECT 'sales' AS table_name, * RENAME (saleid AS row_id)
    FROM sales_snap2
)
SELECT
    table_name, row_id, nullif(row_name, '') AS row_name, nullif(loyaltytier, '') AS loyaltytier,
    customerid, productid, regionid, saleamount, saledate,
    nullif(saleschannel, '') AS saleschannel, last_updated_date
FROM snap2
